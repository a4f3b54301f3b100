"""Command-line interface. Each command runs one job and prints the first rows of its result."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from catalytics.analytics import queries as analytics_queries
from catalytics.cleaning import queries as cleaning_queries
from catalytics.models import queries as model_queries
from catalytics.models.forest import ForestSettings
from catalytics.plans import merges, scoring
from catalytics.plans import queries as job_queries
from catalytics.plans.dashboard import TABS, read_tab
from catalytics.plans.full_run import STAGES, CatalogueRun
from catalytics.plans.history import update_history
from catalytics.plans.load import refresh_summaries, register_tables, get_catalogue
from catalytics.plans.quality_report import check_export
from catalytics.plans.track_versions import catalogue_as_of, store_versions
from catalytics.schema import FEED_FIELDS
from catalytics.session import build_session
from catalytics.sources import files
from catalytics.sources.datasets import open_catalogue, read_parquet
from catalytics.sources.export import Export, ExportOptions, LayoutError
from catalytics.sources.tables import Table, TableSet
from catalytics.streaming import queries as stream_queries
from catalytics.streaming.ingest import FeedIngest, FolderLoad
from catalytics.streaming.inputs import watch_export, watch_feed
from catalytics.streaming.monitors import HitCrossings, HourlyQuality, LiveGenreSummary
from catalytics.streaming.scoring import HitScoring

Arguments = argparse.Namespace
Results = dict[str, DataFrame]

QUERIES = {
    name: query
    for module in (
        cleaning_queries,
        analytics_queries,
        model_queries,
        job_queries,
        stream_queries,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

STREAMS = {
    "csv-load": FolderLoad,
    "ingest": FeedIngest,
    "genres": LiveGenreSummary,
    "quality": HourlyQuality,
    "crossings": HitCrossings,
    "scores": HitScoring,
}


def _run(spark: SparkSession, args: Arguments) -> Results:
    """Load a CSV export, run the analytics, compare the models and publish the dashboard."""
    job = CatalogueRun(
        spark,
        args.export,
        args.store,
        _build_forest_settings(args),
        _build_export_options(args),
        args.strict,
    )
    job.run(args.stage, args.resume)
    return {} if args.stage else {"summary": job.summary()}


def _check(spark: SparkSession, args: Arguments) -> Results:
    """Write a data quality report for a CSV export without loading it."""
    return {
        "report": check_export(
            spark, args.export, args.report, _build_export_options(args)
        )
    }


def _sql(spark: SparkSession, args: Arguments) -> Results:
    """Run a SQL statement against the stored tracks, genre_summary and artist_summary tables."""
    register_tables(spark, args.store)
    return {"result": spark.sql(args.statement)}


def _show(spark: SparkSession, args: Arguments) -> Results:
    """Print the stored analytics results (questions) or model evaluation (models)."""
    return TableSet(spark, files.join(args.store, args.stage)).read()


def _tab(spark: SparkSession, args: Arguments) -> Results:
    """Print the published tables of one dashboard tab."""
    return read_tab(spark, files.join(args.store, "dashboard"), args.tab)


def _diff(spark: SparkSession, args: Arguments) -> Results:
    """Write the list of tracks that loading a CSV export would add, remove or change."""
    tracks = get_catalogue(spark, args.store).read()
    with Export(spark, args.export, _build_export_options(args)).listings() as listings:
        changes = merges.reload_diff(tracks, listings)
        return {
            "changes": Table(spark, files.join(args.store, "reload_diff")).replace(
                changes
            )
        }


def _append(spark: SparkSession, args: Arguments) -> Results:
    """Append the new tracks in a CSV export to the catalogue and refresh its summaries."""
    with Export(spark, args.export, _build_export_options(args)).listings() as listings:
        updated_tracks = merges.append_new_tracks(
            get_catalogue(spark, args.store), listings
        )
    refresh_summaries(spark, args.store)
    return {"tracks": updated_tracks.groupBy("origin").count()}


def _merge(spark: SparkSession, args: Arguments) -> Results:
    """Upsert each track's latest Parquet feed reading into the catalogue and refresh summaries."""
    feed = read_parquet(spark, args.feed, FEED_FIELDS)
    merged_tracks = merges.upsert_feed(get_catalogue(spark, args.store), feed)
    refresh_summaries(spark, args.store)
    return {"tracks": merged_tracks.groupBy("action").count()}


def _history(spark: SparkSession, args: Arguments) -> Results:
    """Update the daily genre summary history from a catalogue and its subsequent feed."""
    tracks = open_catalogue(spark, args.tracks)
    feed = read_parquet(spark, args.feed, FEED_FIELDS)
    history = update_history(tracks, feed, args.output, args.until, args.redo)
    return {"history": history.orderBy("as_of", "total_tracks", ascending=False)}


def _versions(spark: SparkSession, args: Arguments) -> Results:
    """Write the version history of every track from a catalogue and its subsequent feed."""
    tracks = open_catalogue(spark, args.tracks)
    feed = read_parquet(spark, args.feed, FEED_FIELDS)
    return {"versions": store_versions(tracks, feed, args.output)}


def _as_of(spark: SparkSession, args: Arguments) -> Results:
    """Print the catalogue as of a timestamp, assumed to be UTC if it has no offset."""
    timestamp = args.moment.replace(tzinfo=args.moment.tzinfo or timezone.utc)
    return {"tracks": catalogue_as_of(spark, args.versions, timestamp)}


def _train(spark: SparkSession, args: Arguments) -> Results:
    """Train the random forest on the whole catalogue and save the model."""
    tracks = get_catalogue(spark, args.store).read()
    scoring.train_forest(
        tracks, files.join(args.store, "forest"), _build_forest_settings(args)
    )
    return {}


def _score(spark: SparkSession, args: Arguments) -> Results:
    """Predict hits among the new tracks in a CSV export using the saved random forest."""
    tracks = get_catalogue(spark, args.store).read()
    model_path, output_path = (
        files.join(args.store, name) for name in ("forest", "new_track_scores")
    )
    with Export(spark, args.export, _build_export_options(args)).listings() as listings:
        return {
            "scores": scoring.score_new_tracks(
                tracks, listings, model_path, output_path
            )
        }


def _stream(spark: SparkSession, args: Arguments) -> Results:
    """Run a streaming job over a directory of CSV files (csv-load) or Parquet feed files."""
    job_class = STREAMS[args.job]
    job_dir = files.join(args.store, "streams", args.job)
    if job_class is FolderLoad:
        job = FolderLoad(spark, job_dir, args.folder, _build_export_options(args))
        stream = watch_export(spark, args.folder, args.files_per_batch)
    else:
        job = job_class(spark, job_dir)
        stream = watch_feed(spark, args.folder, args.files_per_batch)
    if isinstance(job, HitScoring):
        job.train(get_catalogue(spark, args.store).read())
    if not args.every:
        return {args.job: job.catch_up(stream)}
    job.start(stream, args.every)
    spark.streams.awaitAnyTermination()
    return {}


def _query(spark: SparkSession, args: Arguments) -> Results:
    """Run a named query on the Parquet tables in a data directory."""
    result = QUERIES[args.name](spark, args.data_dir)
    return {
        args.name: Table(spark, args.output).replace(result) if args.output else result
    }


def _build_forest_settings(args: Arguments) -> ForestSettings:
    return ForestSettings(max_training_rows=args.max_training_rows)


def _build_export_options(args: Arguments) -> ExportOptions:
    return ExportOptions(by_place=args.by_place)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="catalytics", description=__doc__)
    parser.add_argument("--rows", type=int, default=20, help="how many rows to print")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        if {"export", "folder"} & set(positionals):
            subparser.add_argument(
                "--by-place",
                action="store_true",
                help="order CSV records by file, not by index",
            )
        return subparser

    run_parser = add_command("run", _run, "export", "store")
    run_parser.add_argument("--stage", choices=STAGES, help="run only this stage")
    run_parser.add_argument(
        "--resume", action="store_true", help="skip the stages that have finished"
    )
    run_parser.add_argument(
        "--strict", action="store_true", help="fail on a missing explicit flag"
    )
    add_command("check", _check, "export", "report")
    add_command("sql", _sql, "store", "statement")
    add_command("show", _show, "store").add_argument(
        "stage", choices=["questions", "models"]
    )
    add_command("tab", _tab, "store").add_argument("tab", choices=TABS)
    add_command("diff", _diff, "export", "store")
    add_command("append", _append, "export", "store")
    add_command("merge", _merge, "feed", "store")
    history_parser = add_command("history", _history, "tracks", "feed", "output")
    history_parser.add_argument(
        "--until", type=date.fromisoformat, default=date.max, metavar="DAY"
    )
    history_parser.add_argument(
        "--redo", type=date.fromisoformat, nargs="+", default=(), metavar="DAY"
    )
    add_command("versions", _versions, "tracks", "feed", "output")
    add_command("as-of", _as_of, "versions").add_argument(
        "moment", type=datetime.fromisoformat
    )
    for training_parser in (run_parser, add_command("train", _train, "store")):
        training_parser.add_argument(
            "--max-training-rows",
            type=int,
            default=ForestSettings.max_training_rows,
            help="the most labelled tracks that the forest learns from; by default all",
        )
    add_command("score", _score, "export", "store")
    stream_parser = add_command("stream", _stream, "folder", "store")
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help="keep running with a batch this often, like '1 minute'"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    query_parser = add_command("query", _query, "data_dir")
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of those below"
    )
    query_parser.epilog = "\n".join(
        f"{name}\n    {QUERIES[name].__doc__}" for name in QUERIES
    )
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.add_argument(
        "--output", help="store the whole result as a table at this path"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return the exit status."""
    args = _parser().parse_args(argv)
    try:
        results = args.action(spark or build_session(), args)
    except (files.MissingInputError, LayoutError) as error:
        print(f"catalytics: {error}", file=sys.stderr)
        return 1
    for title, result in results.items():
        print(title)
        result.show(args.rows, truncate=40)
    return 0
