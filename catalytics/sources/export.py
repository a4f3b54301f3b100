"""Read a CSV export: a single file or a folder of files, each parsed using its own header.

A header lists the track fields in any order, usually after an unnamed row index. A headerless file
that starts with an indexed record uses the default layout. A subfolder of part files, as written
by Spark, is treated as a single file.

Batch and streaming loads share the same parser, regardless of file size or line endings.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql.streaming import DataStreamReader

from catalytics.functions.parsing import NULL_MARKERS, parse_value, split_fields
from catalytics.functions.sql import (
    all_matching_keys,
    to_column_map,
    literal,
    to_aliased_columns,
)
from catalytics.schema import REQUIRED_FIELDS, TRACK_FIELDS
from catalytics.sources import files
from catalytics.sources.csv_lines import BLOCK_KEYS, assemble_records, summarise_blocks
from catalytics.sources.records import (
    HAS_INDEX,
    header_layout_expr,
    parse_fields,
    split_records,
)
from catalytics.sources.scratch import materialise, scratch_folder


class LayoutError(ValueError):
    """Raised when a file's header is invalid or incompatible, before any data is written."""


@dataclass(frozen=True)
class ExportOptions:
    """Options for reading an export.

    ``null_spellings`` lists the strings read as null; narrow it to keep a track that is actually
    named "None". Set ``by_place`` to order listings by file position instead of row index. This is
    needed for a folder of separate exports, where the index restarts in each file.
    """

    null_spellings: Sequence[str] = NULL_MARKERS
    by_place: bool = False


class CsvFiles:
    """A set of CSV files, such as one micro-batch, parsed from the ``lines`` read from a path."""

    def __init__(
        self, lines: DataFrame, path: str, options: ExportOptions = ExportOptions()
    ):
        self.spark = lines.sparkSession
        self.path = path
        self.options = options
        self._lines = lines.withColumns(
            to_column_map(counter="monotonically_increasing_id()")
        )

    @property
    def has_index(self) -> bool:
        """Whether any file has a row index."""
        return bool(self._found.has_index)

    @property
    def file_without_index(self) -> str | None:
        """The path of one file with no row index, or None if there is no such file."""
        return self._found.file_without_index

    @property
    def by_place(self) -> bool:
        """Whether records are ordered by file position instead of row index."""
        return bool(self.file_without_index) or self.options.by_place

    @contextmanager
    def records(
        self, reread: bool = False, by_place: bool = False
    ) -> Iterator[DataFrame]:
        """Yield all records, as returned by ``parse_fields``, with a ``file_name`` column.

        Set ``reread`` if the records will be read more than once: they are then parsed once and
        staged as Parquet until the context exits. When ordering by position (``by_place`` is set
        here or on the instance), ``row_no`` numbers the records across all files in file name
        order, and ``place`` numbers them within each file. Both are 1-based.
        """
        by_place = self.by_place or by_place
        raw_df = assemble_records(
            self._lines, self._blocks, self._found.blocks, self._found.any_open
        )
        parsed_df = parse_fields(split_records(raw_df), self.options.null_spellings)
        if not (by_place or reread):
            yield self._with_file_name(parsed_df)
            return
        with scratch_folder(self.spark, "export") as scratch_dir:
            staging_path = files.join(scratch_dir, "records")
            (_number_within_block(parsed_df) if by_place else parsed_df).write.parquet(
                staging_path
            )
            staged_df = self._with_file_name(
                self.spark.read.schema(parsed_df.schema).parquet(staging_path)
            )
            yield _number_across_blocks(staged_df) if by_place else staged_df

    @contextmanager
    def listings(self) -> Iterator[DataFrame]:
        """Yield only the listing records, for callers that read them once."""
        with self.records() as records_df:
            yield records_df.filter("is_listing")

    @cached_property
    def _blocks(self) -> DataFrame:
        is_record = f"{parse_value('names[0]', 'bigint')} IS NOT NULL"
        return materialise(
            summarise_blocks(self._lines)
            .filter("first_line IS NOT NULL")
            .withColumns(
                to_column_map(names=f"explode(array({split_fields('first_line')}))")
            )
            .withColumns(
                to_column_map(
                    names=f"if({is_record}, {literal(['', *TRACK_FIELDS])}, names)"
                )
            )
            .withColumns(to_column_map(layout=header_layout_expr("names")))
            .drop("first_line", "names")
        )

    @cached_property
    def _found(self) -> Row:
        """A summary of all blocks. Raises ``LayoutError`` if a header lacks a required field."""
        missing_fields_expr = all_matching_keys(
            {name: f"layout.places.{name} = 0" for name in REQUIRED_FIELDS}
        )
        aggregations = to_aliased_columns(
            blocks="count(*)",
            any_open="bool_or(opens_any)",
            has_index=f"bool_or({HAS_INDEX})",
            file_without_index=f"min(if({HAS_INDEX}, NULL, file_path))",
            refused="min(if(size(lacking) > 0, struct(file_path, lacking), NULL))",
        )
        summary = (
            self._blocks.withColumns(to_column_map(lacking=missing_fields_expr))
            .agg(*aggregations)
            .first()
        )
        if summary.refused:
            path, missing_fields = summary.refused
            raise LayoutError(
                f"the header of {path} lacks the track fields {', '.join(missing_fields)}"
            )
        return summary

    def _with_file_name(self, records_df: DataFrame) -> DataFrame:
        """Add ``file_name``: the export's top-level file or subfolder containing each record."""
        depth = files.folder_depth(self.spark, self.path)
        # The path is a URI, with or without a host after its scheme.
        segment_count = f"{depth} + if(contains(file_path, '://'), 4, 2)"
        entry_expr = f"substring_index(substring_index(file_path, '/', {segment_count}), '/', -1)"
        partition_value = _percent_decode("substring_index(_name, '=', -1)")
        name_expr = f"if(startswith(_name, 'file_name='), {partition_value}, _name)"
        columns = to_aliased_columns(
            _entry=entry_expr, _name=_percent_decode("_entry"), file_name=name_expr
        )
        return records_df.select("*", *columns).drop("_entry", "_name")


class Export(CsvFiles):
    """The CSV export at a path. Raises ``MissingInputError`` if it is missing or empty."""

    def __init__(
        self, spark: SparkSession, path: str, options: ExportOptions = ExportOptions()
    ):
        lines = read_export_lines(
            spark.read, files.require_path(spark, path, "CSV export")
        )
        super().__init__(_pin_scan_partitions(lines), path, options)
        if not (self.has_index or self.file_without_index):
            raise files.MissingInputError(
                "CSV file with a header of track fields", path
            )


def read_export_lines(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read the raw lines of the files at a path, each with its file path and block offset."""
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path", "_metadata.file_block_start AS block", "value"
    )


def _pin_scan_partitions(lines: DataFrame) -> DataFrame:
    """Pin the file splits, which Spark would otherwise replan per action from available cores."""
    spark, java_df = lines.sparkSession, lines._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(java_df.rdd(), java_df.schema()), spark
    )


def _percent_decode(expr: str) -> str:
    """Build SQL that percent-decodes a path segment without turning plus signs into spaces."""
    return f"if(contains({expr}, '%'), url_decode(replace({expr}, '+', '%2B')), {expr})"


def _number_within_block(parsed_df: DataFrame) -> DataFrame:
    row_number_expr = (
        "bigint(row_number() OVER (PARTITION BY file_path, block ORDER BY counter))"
    )
    return parsed_df.filter("is_listing OR NOT is_header").withColumns(
        to_column_map(counter=row_number_expr)
    )


def _number_across_blocks(staged_df: DataFrame) -> DataFrame:
    """Derive global and per-file row numbers from block offsets, sorting only one row per block."""
    order_by = "ORDER BY file_name, length(file_path), file_path, block"
    offsets_df = (
        staged_df.groupBy("file_name", *BLOCK_KEYS)
        .agg(*to_aliased_columns(size="count(*)"))
        .selectExpr(
            *BLOCK_KEYS,
            f"sum(size) OVER ({order_by}) - size AS export_shift",
            f"sum(size) OVER (PARTITION BY file_name {order_by}) - size AS file_shift",
        )
    )
    return (
        staged_df.join(offsets_df, BLOCK_KEYS)
        .withColumns(
            to_column_map(row_no="counter + export_shift", place="counter + file_shift")
        )
        .drop("export_shift", "file_shift")
    )
