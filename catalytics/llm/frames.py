"""Shared DataFrame helpers for the corpus operators: materialization and skew-tolerant joins."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalytics.operators.joins import join_null_safe, join_salted
from catalytics.session import shuffle_partitions
from catalytics.sources import files
from catalytics.sources.scratch import new_scratch_path

# Session config key for the broadcast threshold, which is compared with a table's measured size.
BROADCAST_BYTES_KEY = "spark.catalytics.broadcastBytes"

_DEFAULT_BROADCAST_BYTES = 8 << 20
_BYTES_PER_ROW, _BYTES_PER_FIELD = 32, 16
_REPEATS_PER_CHUNK = 4096
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark clean up the shuffle files of each write in this context as soon as it commits."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def create_session_temp_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory in shared scratch storage that is deleted when Spark exits."""
    temp_dir = new_scratch_path(spark, purpose)
    fs, hadoop_path = files.locate(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in shared storage so that it survives executor loss."""
    spark = df.sparkSession
    path = files.join(create_session_temp_dir(spark, "step"), "rows")
    with releasing_shuffles(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def _fits_broadcast(df: DataFrame) -> bool:
    row_bytes = F.lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns))
    for name, dtype in df.dtypes:
        if dtype == "string":
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_KEY, str(_DEFAULT_BROADCAST_BYTES))
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_col: str
) -> DataFrame:
    """Null-safe left join to a lookup table that has scalar columns and one row per key.

    The lookup table is broadcast if it fits the threshold. Otherwise the join is salted by
    ``salt_col`` to spread hot keys across tasks, which reads ``df`` twice.
    """
    lookup_df = stored(lookup_df)
    if _fits_broadcast(lookup_df):
        return join_null_safe(df, F.broadcast(lookup_df), keys, "left")
    return join_salted(df, lookup_df, keys, salt_col)


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join on ``doc_id``. A small set of excluded ids is broadcast to avoid shuffling text."""
    excluded_ids = stored(excluded_docs.select("doc_id"))
    right_df = (
        F.broadcast(excluded_ids) if _fits_broadcast(excluded_ids) else excluded_ids
    )
    return docs.join(right_df, docs["doc_id"] == right_df["doc_id"], "left_anti")


def get_cluster_parallelism(spark: SparkSession) -> int:
    """Return the partition count for a stage that should use the whole cluster."""
    return max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def replicate_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 0 in a new ``index_col``.

    Large counts are exploded in chunks across tasks, so no task or array holds all copies of a row.
    """
    chunk_starts = f"sequence(0L, {count_col} - 1, {_REPEATS_PER_CHUNK}L)"
    chunk_indices = f"sequence({index_col}, least({index_col} + {_REPEATS_PER_CHUNK}, {count_col}) - 1)"
    return (
        df.filter(F.col(count_col) > 0)
        .withColumn(index_col, F.explode(F.expr(chunk_starts)))
        .repartition(get_cluster_parallelism(df.sparkSession))
        .withColumn(index_col, F.explode(F.expr(chunk_indices)))
    )


def has_duplicate_keys(df: DataFrame, key: str, max_count: int = 1) -> bool:
    """Return whether any key, including null, has over ``max_count`` rows. Reads only ``key``."""
    return (
        not df.select(key)
        .groupBy(key)
        .count()
        .filter(F.col("count") > max_count)
        .isEmpty()
    )


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row that sorts first by ``order_col`` for each id.

    The duplicate check reads only the id column. If ids are unique, full rows are not shuffled.
    """
    df = df.filter(F.col(key).isNotNull())
    if not has_duplicate_keys(df, key):
        return df
    rank_col = f"rank_{uuid.uuid4().hex}"
    window = Window.partitionBy(key).orderBy(
        F.asc_nulls_last(order_col), F.to_json(F.struct("*"))
    )
    return (
        df.withColumn(rank_col, F.row_number().over(window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )
