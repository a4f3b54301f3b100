"""Streaming ingestion from the feed or from a folder of CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from catalytics.cleaning import rules
from catalytics.cleaning.quarantine import RECORD_COLUMNS
from catalytics.functions.sql import to_column_map, literal, to_aliased_columns
from catalytics.operators.ranking import first_per_group
from catalytics.schema import CATALOGUE_FIELDS, TRACK_FIELDS, to_ddl
from catalytics.session import run_concurrently
from catalytics.sources import files
from catalytics.sources.export import CsvFiles, ExportOptions, LayoutError
from catalytics.sources.keyed import KeyedTable
from catalytics.sources.records import find_malformed_records
from catalytics.sources.tables import Table
from catalytics.streaming.job import StreamJob
from catalytics.streaming.state import first_row_changelog
from catalytics.streaming.updates import RunningTotals

KEPT = "kept"

_OUTCOMES = (*rules.REJECTION_CONDITIONS, KEPT)

# The sort keys that determine a track's first listing, and the fields needed for its audit counts.
_RANK_FIELDS = {"part": "string", "row_no": "bigint"}
_ENTRY_FIELDS = {"track_id": "string", "file_name": "string", "outcome": "string"}


class FeedIngest(StreamJob):
    """Deduplicates the feed, storing the cleaned first message for each track.

    The state store holds each track's lowest ``feed_id``. A late message with a lower ID replaces
    it, and if that message is invalid the track is deleted. No batch reads the stored table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        fields = {"feed_id": "bigint", **CATALOGUE_FIELDS}
        self.tracks = KeyedTable(spark, self.path("tracks"), fields, "track_id")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        message_expr = f"struct(feed_id, {', '.join(TRACK_FIELDS)})"
        deduplicated_df = stream_df.groupBy("track_id").agg(
            *to_aliased_columns(message=f"min_by({message_expr}, feed_id)")
        )
        return rules.standardise(deduplicated_df.select("message.*"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.tracks.upsert(batch_df, batch_id, present=rules.IS_VALID)

    def result(self) -> DataFrame:
        return self.tracks.read()


class FolderLoad(StreamJob):
    """Ingests the lines ``watch_export`` reads from a folder and maintains per-file audit counts.

    One stream parses each micro-batch like a batch load, quarantines records that are not listings,
    and stores each track's first listing in that batch. A second stream deduplicates these across
    batches using the state store. Each listing is initially counted as a duplicate. It moves to its
    validation outcome when it becomes its track's first, and reverts if an earlier one arrives.

    The first files determine whether listings are ordered by row index or file position. Under
    index ordering, a later file with no index is rejected; set ``by_place`` for such folders.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        inbox: str,
        options: ExportOptions = ExportOptions(),
    ):
        super().__init__(spark, folder)
        self.inbox, self.options = inbox, options
        fields = _ENTRY_FIELDS | CATALOGUE_FIELDS
        self.candidates = Table(spark, self.path("candidates"), _RANK_FIELDS | fields)
        self.firsts = KeyedTable(spark, self.path("first_listings"), fields, "track_id")
        self.quarantine = Table(spark, self.path("quarantine"))
        self.arrivals = self._counts_by_file("arrivals", "data_records")
        self.outcomes = self._counts_by_file("outcomes", "firsts", *_OUTCOMES)

    def start(
        self, stream_df: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        parse_query = self._launch(stream_df, self._parse, "parsing_progress", every)
        if not every:
            parse_query.awaitTermination()
        files.ensure_folder(self.spark, self.candidates.path)
        # This also reads uncommitted files. A retry writes the same rows, which are deduplicated.
        reader = files.file_stream_reader(self.spark).schema(
            to_ddl(self.candidates.fields)
        )
        candidates_df = reader.parquet(
            self.candidates.path, recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        return [parse_query, *super().start(candidates_df, every)]

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return first_row_changelog(
            stream_df, "track_id", list(_RANK_FIELDS), _ENTRY_FIELDS
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = self.firsts.upsert(batch_df, batch_id, present="sign > 0")
        deltas = {name: f"if(outcome = {literal(name)}, sign, 0)" for name in _OUTCOMES}
        self.outcomes.add(
            changes_df.select(
                "file_name", *to_aliased_columns(firsts="sign", **deltas)
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        audit_df = (
            self.arrivals.read()
            .join(self.outcomes.read(), "file_name", "left")
            .fillna(0)
        )
        duplicate_count_expr = f"data_records - firsts AS {rules.DUPLICATE_REASON}"
        return audit_df.selectExpr(
            "file_name", "data_records", duplicate_count_expr, *_OUTCOMES
        )

    def tracks(self) -> DataFrame:
        """Return the cleaned tracks, equivalent to a batch load of all files ingested so far."""
        return (
            self.firsts.read()
            .filter(f"outcome = {literal(KEPT)}")
            .selectExpr(*CATALOGUE_FIELDS)
        )

    def _counts_by_file(self, name: str, *count_columns: str) -> RunningTotals:
        fields = {"file_name": "string", **dict.fromkeys(count_columns, "bigint")}
        return RunningTotals(
            Table(self.spark, self.path(name), fields),
            key="file_name",
            size=count_columns[0],
        )

    def _parse(self, lines_df: DataFrame, batch_id: int) -> None:
        csv_files = CsvFiles(lines_df, self.inbox, self.options)
        order_by_position = self._goes_by_place(csv_files)
        # Sort by file name, then by the length of the part file's path, then by the path itself.
        part_sort_key = (
            "concat_ws(' ', hex(file_name), lpad(length(file_path), 6, '0'), file_path)"
        )
        derived_columns = to_column_map(
            part=part_sort_key if order_by_position else "''",
            outcome=f"coalesce({rules.REJECTION_REASON}, {literal(KEPT)})",
        )
        with csv_files.records(reread=True, by_place=order_by_position) as records_df:
            listings_df = records_df.filter("is_listing")
            deduplicated_df = first_per_group(
                listings_df, ["track_id"], ["row_no"]
            ).withColumns(derived_columns)
            candidates_df = rules.standardise(deduplicated_df).select(
                *self.candidates.fields
            )
            counts_df = listings_df.selectExpr("file_name", "1 AS data_records")
            malformed_df = find_malformed_records(
                records_df.filter("NOT is_listing")
            ).select(*RECORD_COLUMNS)
            run_concurrently(
                self.spark,
                [
                    lambda: self.candidates.append(candidates_df, batch_id),
                    lambda: self.arrivals.add(counts_df, batch_id),
                    lambda: self.quarantine.append(malformed_df, batch_id),
                ],
            )

    def _goes_by_place(self, csv_files: CsvFiles) -> bool:
        ordering_path = self.path("listing_order.txt")
        ordering = "place" if csv_files.by_place else "index"
        if files.exists(self.spark, ordering_path):
            ordering = files.read_text(self.spark, ordering_path)
        elif csv_files.by_place or csv_files.has_index:
            files.write_text(self.spark, ordering_path, ordering)
        if ordering == "index" and csv_files.file_without_index:
            raise LayoutError(
                f"{csv_files.file_without_index} lacks the index of earlier files"
            )
        return ordering == "place"
