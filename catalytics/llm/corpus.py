"""Schemas and readers for the corpus tables, and word tokenisation patterns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalytics.sources import files
from catalytics.sources.datasets import dataset_path, read_parquet

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}

# Words are delimited by ASCII whitespace: space, and tab through carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

_SMALL_TABLE_BYTES_PER_CORE = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables defined in ``TABLE_SCHEMAS``."""
    return read_parquet(spark, dataset_path(data_dir, name), TABLE_SCHEMAS[name])


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning across all cores if it is too small to split on read."""
    docs = read_table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = files.count_bytes(spark, dataset_path(data_dir, "documents"))
    return (
        docs.repartition(num_cores)
        if size_bytes < num_cores * _SMALL_TABLE_BYTES_PER_CORE
        else docs
    )


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``vec_id`` and ``embedding`` (single or double precision) from ``embeddings``."""
    path = files.require_path(spark, dataset_path(data_dir, "embeddings"), "table")
    return spark.read.parquet(path).select("vec_id", "embedding")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def word_count() -> Column:
    """Count the words in the ``text`` column; null text counts as 0."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
