"""Tests that the byte-level tokenizer's token IDs match those from the published GPT-2 pattern."""

from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

GPT2_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
FRAGMENTS = [*" \n\t\xa0'stmd7-é漢😀", "  ", "re", "ve", "ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def published(tokenizer):
    return replace(tokenizer, pattern=GPT2_SPLIT_PATTERN)


@settings(deadline=None, database=None, max_examples=500)
@given(text=st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_matches_gpt2_pattern_on_whitespace_contractions_and_unicode(
    tokenizer, published, text
):
    assert tokenizer.encode(text).tolist() == published.encode(text).tolist()


def test_matches_gpt2_pattern_on_sample(tokenizer, published, sample_docs):
    for row in sample_docs:
        assert (
            tokenizer.encode(row["text"]).tolist()
            == published.encode(row["text"]).tolist()
        )
