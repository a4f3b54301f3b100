"""Tests that rebatching by key buffers at most one group plus one batch."""

from collections import Counter

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from catalytics.llm.arrays import rebatch_by_key


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-3, 3)).map(sorted), st.integers(1, 5))
@example([0, 0, 1, 1, 2, 2, 3, 3], 2)
def test_rebatch_by_key_emits_whole_groups_with_bounded_buffering(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    groups = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert [key for group in groups for key in group] == keys
    assert sum(len(set(group)) for group in groups) == len(set(keys))
    assert all(
        len(group) < max(Counter(keys).values()) + batch_size for group in groups
    )
