"""A mergeable quantile sketch for non-negative values (DDSketch; Masson et al., 2019).

A sketch is a table of counts over logarithmic buckets, with one row per non-empty bucket. Merging
sums the counts, so the result is independent of partitioning and merge order, and sketches from
separate crawls can be stored and merged later. Quantile estimates are within ``RELATIVE_ERROR`` of
the true value, and values up to ``MIN_VALUE`` are treated as zero.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
MIN_VALUE = 1e-4

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Build one sketch per group from non-null values, as rows of ``bucket`` and ``weight``."""
    bucket = F.ceil(
        F.log(F.greatest(F.col(value_col) / MIN_VALUE, F.lit(1.0)))
        / math.log(_BUCKET_GROWTH_FACTOR)
    )
    non_null_df = df.filter(F.col(value_col).isNotNull())
    return non_null_df.groupBy(*group_cols, bucket.alias("bucket")).agg(
        F.count("*").alias("weight")
    )


def merge_sketches(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches that have the same values in ``group_cols``."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("weight").alias("weight"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return each sketch's total ``weight`` and one quantile column per named probability.

    Each quantile is the smallest value whose cumulative weight fraction reaches the probability.
    """
    window = Window.partitionBy(*group_cols)
    cdf = F.sum("weight").over(window.orderBy("bucket")) / F.sum("weight").over(window)
    bucket_estimate = F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket") * (
        2 * MIN_VALUE / (1 + _BUCKET_GROWTH_FACTOR)
    )
    value = F.when(F.col("bucket") > 0, bucket_estimate).otherwise(0.0)
    quantile_columns = [
        F.min(F.when(F.col("covered") >= probability, value)).alias(name)
        for name, probability in probabilities.items()
    ]
    cumulative_df = sketches.withColumn("covered", cdf)
    return cumulative_df.groupBy(*group_cols).agg(
        F.sum("weight").alias("weight"), *quantile_columns
    )
