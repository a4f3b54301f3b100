"""Fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest

from catalytics.llm.frames import BROADCAST_BYTES_KEY
from catalytics.llm.queries import BYTE_VOCABULARY
from catalytics.llm.vocabularies import ByteTokenizer, vocabulary_path


@pytest.fixture
def without_broadcasts(spark, as_on_a_cluster):
    """Force every lookup to use the salted join intended for large tables."""
    spark.conf.set(BROADCAST_BYTES_KEY, "-1")
    yield
    spark.conf.unset(BROADCAST_BYTES_KEY)


@pytest.fixture(scope="session")
def sample_docs(sample):
    return pq.read_table(f"{sample}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def tiny_docs(tiny):
    return pq.read_table(f"{tiny}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def tokenizer():
    return ByteTokenizer.read(vocabulary_path(BYTE_VOCABULARY))
