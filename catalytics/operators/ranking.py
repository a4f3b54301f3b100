"""Top-N queries over a whole DataFrame or per group.

Spark applies these limits map-side before the shuffle, so each task emits at most ``limit`` rows
per group. The sort keys must define a total order, or ties are broken nondeterministically.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Keys = Sequence[Column | str]


def top_n_per_group(df: DataFrame, by: Keys, order: Keys, limit: int) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based ``position`` in it."""
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def first_per_group(df: DataFrame, by: Keys, order: Keys) -> DataFrame:
    """Return the first row of each group with all its columns. Null keys form one group."""
    return top_n_per_group(df, by, order, 1).drop("position")


def top_n(df: DataFrame, order: Keys, limit: int) -> DataFrame:
    """Return the first ``limit`` rows, with a 1-based ``position`` as the first column."""
    position = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(limit).select(position.alias("position"), "*")


def get_page(df: DataFrame, order: Keys, page_number: int, page_size: int) -> DataFrame:
    """Return one page (1-based). Suits early pages; use ``number_rows`` to paginate all rows."""
    if page_number < 1 or page_size < 1:
        raise ValueError(
            f"page number and size must be positive, not {page_number} and {page_size}"
        )
    return df.orderBy(*order).offset((page_number - 1) * page_size).limit(page_size)
