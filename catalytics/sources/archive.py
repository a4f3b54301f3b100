"""Restore an export archived as a table of records to CSV files for loading.

Each task writes its own part files, each starting with the header, so no single file is too large
to write or read.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from catalytics.functions.sql import to_column_map, literal
from catalytics.operators.grids import union_by_name
from catalytics.sources import files
from catalytics.sources.records import INDEXED_HEADER
from catalytics.sources.scratch import scratch_folder

# Bounds on records per part file. Within them, the target is one part file per core.
_MIN_PART_SIZE = 5_000
_MAX_PART_SIZE = 1_000_000

# The lower 33 bits of monotonically_increasing_id() hold the row index within the partition.
_ROW_IN_TASK = f"monotonically_increasing_id() % {1 << 33}"


@contextmanager
def unpacked(records: DataFrame) -> Iterator[str]:
    """Yield the path of a temporary export written as evenly sized part files.

    The index column defines row order, so the original file boundaries are not needed.
    """
    records_per_core = (
        records.count() // records.sparkSession.sparkContext.defaultParallelism + 1
    )
    part_size = min(max(records_per_core, _MIN_PART_SIZE), _MAX_PART_SIZE)
    lines = records.sortWithinPartitions("record_no")
    with scratch_folder(records.sparkSession, "archive") as scratch_dir:
        yield _write(
            lines,
            files.join(scratch_dir, "export"),
            INDEXED_HEADER,
            part_size=part_size,
        )


@contextmanager
def restored(records: DataFrame, header: str = INDEXED_HEADER) -> Iterator[str]:
    """Yield the path of a temporary export written by ``restore``."""
    with scratch_folder(records.sparkSession, "archive") as scratch_dir:
        yield restore(records, files.join(scratch_dir, "export"), header)


def restore(records: DataFrame, path: str, header: str = INDEXED_HEADER) -> str:
    """Write a new export partitioned by ``file_name`` and ordered by ``record_no``.

    Requires a global sort. Each source file becomes a directory of consecutive part files.
    """
    header_rows = (
        records.select("file_name")
        .distinct()
        .withColumns(to_column_map(record=literal(header)))
    )
    lines = union_by_name([records.filter(f"record != {literal(header)}"), header_rows])
    return _write(
        lines.orderBy("file_name", "record_no"), path, header, folders=["file_name"]
    )


def _write(
    lines: DataFrame,
    path: str,
    header: str,
    folders: Sequence[str] = (),
    part_size: int = 0,
) -> str:
    spark = lines.sparkSession
    header_sql = literal(header)
    row_in_part = f"{_ROW_IN_TASK} % {part_size}" if part_size else _ROW_IN_TASK
    # A plain projection lets the writer detect the existing ordering and skip its unstable sort.
    text_expr = f"if({row_in_part} = 0 AND record != {header_sql}, {header_sql} || char(10) || record, record)"
    writer = lines.selectExpr(*folders, text_expr).write.option(
        "maxRecordsPerFile", part_size
    )
    writer.partitionBy(*folders).text(path)
    if not files.count_bytes(spark, path):
        files.write_text(spark, files.join(path, "empty.csv"), f"{header}\n")
    return path
