"""Tests for the DataFrame helpers shared by the corpus operators."""

from collections import Counter

from pyspark.sql import functions as F

from catalytics.llm.frames import replicate_rows


def test_replicate_rows_spreads_large_counts_across_partitions(spark):
    counts = [None, -1, 0, 1, 4096, 4097, 100_000]
    df = spark.createDataFrame([(count,) for count in counts], "count long")
    actual = (
        replicate_rows(df, "count", "turn")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    expected = [(count, index) for count in counts for index in range(count or 0)]
    assert sorted(row[:2] for row in actual) == expected
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 3
