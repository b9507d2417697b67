"""The command line: ``python -m jobmart COMMAND``, or the same through ``spark-submit``."""

import argparse
import logging
import os
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from jobmart.functions.times import Snapshot
from jobmart.jobs import (
    collect,
    compaction,
    dashboard,
    lake,
    mart,
    recommendations,
    scheduled,
)
from jobmart.jobs.profiles import publish_repaired_profiles
from jobmart.operators.encoders import Encoder, LanguageModelEncoder, MeanOfTerms
from jobmart.operators.recommend import search_by_skill_text
from jobmart.operators.word_vectors import Training
from jobmart.plans.registry import get_all_queries
from jobmart.runtime import create_local_df
from jobmart.schemas import LONG, TABLE_SCHEMAS, make_struct
from jobmart.session import build_session
from jobmart.sources.api import HttpSender, LiveTransport
from jobmart.sources.catalog import run_sql
from jobmart.sources.files import exists, read_published, replace_table, stream_parquet
from jobmart.sources.lake import Lake, DirectoryLakeSource
from jobmart.sources.tables import read_with_table_schema, table_path
from jobmart.sources.vectors import PostingIndexStore
from jobmart.streaming.collection import StreamingPipeline

ACCESS_KEY_VARIABLE = "JOBMART_ACCESS_KEY"

Result = DataFrame | str


def _require_existing_path(spark: SparkSession, path: str) -> str:
    """A path that must be there. A mistyped one would read as an empty table and be published."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Nothing is stored at {path}")
    return path


def _load_pages(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """The responses of the scheduled time: from a log, or fetched now."""
    if args.pages:
        return read_with_table_schema(spark, "api_pages", args.pages)
    transport = LiveTransport(
        HttpSender(args.api_url, os.environ[ACCESS_KEY_VARIABLE]),
        args.delay,
        args.connections,
    )
    # The run is numbered by its scheduled time, so that a retry replaces it.
    search = create_local_df(
        spark, [(int(args.run_time.timestamp()),)], make_struct(run_id=LONG)
    )
    return collect.retry_failed_pages(
        collect.fetch_pages(search, transport, args.run_time), transport, args.repairs
    )


def _collect(spark: SparkSession, args: argparse.Namespace) -> Result:
    """Store the API's pages for one scheduled time as raw JSON."""
    return collect.collect_snapshot(_load_pages(spark, args), args.run_time, args.raw)


def _run(spark: SparkSession, args: argparse.Namespace) -> Result:
    """Collect one scheduled time and carry it through the lake to the mart."""
    return scheduled.run_all(
        _load_pages(spark, args), args.run_time, scheduled.Layers.under(args.root)
    )


def _follow(spark: SparkSession, args: argparse.Namespace) -> Result:
    """Carry API pages through the raw store and the lake to the mart, as their files arrive."""
    layers = scheduled.Layers.under(args.root)
    pages = stream_parquet(
        spark,
        _require_existing_path(spark, args.pages),
        TABLE_SCHEMAS["api_pages"],
        args.files_per_batch,
    )
    StreamingPipeline(spark, layers, f"{args.root}/chain-state").start(
        pages, args.every
    ).awaitTermination()
    return layers.mart


def _lake(spark: SparkSession, args: argparse.Namespace) -> Result:
    """Flatten raw JSON into one snapshot of the lake."""
    return lake.load_raw_snapshot(
        spark, args.raw_path, args.run_stamp, args.lake, multi_line=not args.lines
    )


def _mart(spark: SparkSession, args: argparse.Namespace) -> Result:
    """Rebuild one day's mart from that day's lake folder."""
    return mart.refresh_day(spark, args.lake_folder, args.mart, args.newest_by)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> Result:
    """Bring the mart of a range of days up to date."""
    folder = DirectoryLakeSource(spark, _require_existing_path(spark, args.lake))
    return mart.backfill(
        spark,
        folder,
        args.mart,
        args.first_day,
        args.last_day,
        newest_by=args.newest_by,
        force=args.force,
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> Result:
    """Merge the small files of the lake's snapshots."""
    return compaction.compact_lake(
        spark,
        _require_existing_path(spark, args.lake),
        args.first_day,
        args.last_day,
        args.file_bytes,
    )


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> Result:
    """Publish the dashboard's panels for one day."""
    stored = Lake(spark, _require_existing_path(spark, args.lake))
    dashboard.publish_dashboard(stored.read_newest(args.day), args.to, args.day)
    return args.to


def _panels(spark: SparkSession, args: argparse.Namespace) -> Result:
    """Show all charts and lists for one job, region, experience and education."""
    rows = Lake(spark, _require_existing_path(spark, args.lake)).read_newest()
    return dashboard.build_panels_for_input(
        rows, args.job, args.region, args.years, args.education
    )


def _build_encoder(spark: SparkSession, args: argparse.Namespace) -> Encoder:
    return (
        LanguageModelEncoder(spark, args.model)
        if args.model
        else MeanOfTerms(read_published(spark, args.term_vectors))
    )


def _read_snapshot_rows(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    stored = Lake(spark, _require_existing_path(spark, args.lake))
    if args.snapshot and args.snapshot not in stored.snapshots():
        raise LookupError(
            f"The lake has no snapshot of {args.snapshot.day} at {args.snapshot.hour}h"
        )
    return stored.read([args.snapshot]) if args.snapshot else stored.read_newest()


def _recommend(spark: SparkSession, args: argparse.Namespace) -> Result:
    """Publish each user's most similar postings."""
    rows = _read_snapshot_rows(spark, args)
    profiles = read_with_table_schema(spark, "user_profiles", args.profiles)
    encoder = _build_encoder(spark, args)
    changes = recommendations.refresh_recommendations(
        rows,
        profiles,
        encoder,
        args.to,
        args.vector_store,
        args.snapshot,
        args.length,
        recall=args.recall,
    )
    if args.changes:
        replace_table(changes, args.changes)
    return args.to


def _search(spark: SparkSession, args: argparse.Namespace) -> Result:
    """Show the postings that are most similar to typed skills, such as "Python, Spark"."""
    indexes = PostingIndexStore(spark, args.vector_store, _build_encoder(spark, args))
    index = (
        indexes.store(_read_snapshot_rows(spark, args), args.snapshot)
        if args.lake
        else indexes.open(args.snapshot)
    )
    return search_by_skill_text(index, args.skills, indexes.encoder, args.length)


def _train(spark: SparkSession, args: argparse.Namespace) -> Result:
    """Learn term vectors from the lake's job names, for use as --term-vectors."""
    training = Training(
        args.dimensions,
        args.min_postings,
        passes=args.passes,
        partitions=args.partitions,
    )
    recommendations.publish_term_vectors(
        Lake(spark, _require_existing_path(spark, args.lake)).read(), args.to, training
    )
    return args.to


def _repair(spark: SparkSession, args: argparse.Namespace) -> Result:
    """Publish the profiles with jobs, skills and provinces as postings write them, for use as --profiles."""
    rows = Lake(spark, _require_existing_path(spark, args.lake)).read()
    publish_repaired_profiles(
        rows, read_with_table_schema(spark, "user_profiles", args.profiles), args.to
    )
    return table_path(args.to, "user_profiles")


def _sql(spark: SparkSession, args: argparse.Namespace) -> Result:
    """Ask the stored lake and mart a question in SQL."""
    return run_sql(
        spark,
        args.text,
        _require_existing_path(spark, args.lake),
        _require_existing_path(spark, args.mart),
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> Result:
    """Run a ready-made query over a folder of input tables."""
    return get_all_queries()[args.name](spark, args.data)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="jobmart", description="Job-posting analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action, *required_paths: str) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_")
        summary = action.__doc__
        options = commands.add_parser(name, help=summary, description=summary)
        options.set_defaults(action=action)
        for path in required_paths:
            options.add_argument(f"--{path}", required=True, metavar="PATH")
        return options

    for options in (command(_collect, "raw"), command(_run, "root")):
        options.add_argument(
            "--run-time",
            required=True,
            type=datetime.fromisoformat,
            help="with UTC offset",
        )
        source = options.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--pages", metavar="PATH", help="a Parquet log of responses"
        )
        source.add_argument(
            "--api-url", help=f"fetch now, with the key in ${ACCESS_KEY_VARIABLE}"
        )
        options.add_argument(
            "--delay", type=float, default=1.0, help="seconds between requests"
        )
        options.add_argument("--connections", type=int, default=1)
        options.add_argument(
            "--repairs",
            type=int,
            default=2,
            help="how often failed pages are requested again",
        )

    options = command(_follow, "pages", "root")
    options.add_argument(
        "--every",
        help='keep running at an interval such as "1 minute"; else stop when caught up',
    )
    options.add_argument("--files-per-batch", type=int)

    options = command(_lake, "raw-path", "lake")
    options.add_argument("--run-stamp", required=True, help="UTC yyyyMMddHH")
    options.add_argument(
        "--lines",
        action="store_true",
        help="a document per line, as the collector writes",
    )

    one_day = command(_mart, "lake-folder", "mart")
    many_days = command(_backfill, "lake", "mart")
    for options in (one_day, many_days):
        options.add_argument(
            "--newest-by", choices=("write_time", "snapshot_hour"), default="write_time"
        )
    many_days.add_argument("--first-day", required=True, type=date.fromisoformat)
    many_days.add_argument("--last-day", type=date.fromisoformat)
    many_days.add_argument(
        "--force", action="store_true", help="also rebuild days that are up to date"
    )

    compact = command(_compact, "lake")
    compact.add_argument("--first-day", type=date.fromisoformat, default=date.min)
    compact.add_argument("--last-day", type=date.fromisoformat, default=date.max)
    compact.add_argument("--file-bytes", type=int, default=compaction.TARGET_FILE_BYTES)

    command(_dashboard, "lake", "to").add_argument("--day", type=date.fromisoformat)

    panels = command(_panels, "lake")
    for name, kind in (
        ("job", str),
        ("region", str),
        ("years", int),
        ("education", int),
    ):
        panels.add_argument(f"--{name}", type=kind)

    recommend = command(_recommend, "lake", "profiles", "to")
    search = command(_search, "vector-store")
    for options in (recommend, search):
        encoder = options.add_mutually_exclusive_group(required=True)
        encoder.add_argument(
            "--term-vectors",
            metavar="PATH",
            help="a Parquet table of term and embedding",
        )
        encoder.add_argument(
            "--model",
            metavar="PATH",
            help="a folder with model.onnx and tokenizer.json",
        )
        options.add_argument(
            "--run-stamp",
            dest="snapshot",
            type=Snapshot.from_stamp,
            help="UTC yyyyMMddHH; by default the newest",
        )
        options.add_argument("--length", type=int, default=10)
    recommend.add_argument(
        "--vector-store",
        metavar="PATH",
        help="keep vectors here, and encode only new texts",
    )
    recommend.add_argument(
        "--changes", metavar="PATH", help="publish here how each list has changed"
    )
    recommend.add_argument(
        "--recall",
        type=float,
        help="the share of the true best that is enough; by default all",
    )
    search.add_argument(
        "--lake",
        metavar="PATH",
        help="index the snapshot first, unless the store has it",
    )
    search.add_argument("skills", nargs="+")

    options = command(_train, "lake", "to")
    for name in ("dimensions", "min_postings", "passes", "partitions"):
        options.add_argument(
            f"--{name.replace('_', '-')}", type=int, default=getattr(Training, name)
        )
    command(_repair, "lake", "profiles", "to")

    sql = command(_sql, "lake", "mart")
    query = command(_query, "data")
    sql.add_argument("text")
    query.add_argument(
        "name",
        choices=sorted(get_all_queries()),
        metavar="NAME",
        help="one of %(choices)s",
    )
    for options in (many_days, compact, panels, search, sql, query):
        options.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )
        options.add_argument("--show", type=int, default=20, metavar="ROWS")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. A job prints where it stored its output, and a query prints its first rows."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("jobmart").setLevel(logging.INFO)
    result = args.action(build_session(), args)
    if isinstance(result, str):
        print(result)
    elif args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=60)
