"""Command-line interface: ``python -m quartermill COMMAND --landing FOLDER --store FOLDER ...``."""

import argparse
import datetime as dt
import inspect
import logging
import pkgutil
import re
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.plans.archives import archive_migration
from quartermill.plans.daily_update import daily_cycle, update_history
from quartermill.plans.history import history_profile, merge_loads
from quartermill.plans.history_stage import (
    download_queue,
    history_backfill,
    load_history,
)
from quartermill.plans.load_log import FRESH_DAYS
from quartermill.plans.page_audits import landed_page_retention
from quartermill.plans.records import frequent_words
from quartermill.plans.snapshots import read_csv_snapshots
from quartermill.plans.text_stores import line_store
from quartermill.plans.ticker_stage import (
    SITE,
    StageFailed,
    listing_manifest,
    subsector_ticker_job,
    ticker_snapshot_job,
)
from quartermill.plans.upkeep import compact_store, publish_reports
from quartermill.sources import schemas
from quartermill.sources.scratch import new_store_path
from quartermill.sources.tables import (
    read_current_history,
    read_loads,
    get_snapshot_table,
)
from quartermill.sources.text_lines import land_text_files

logger = logging.getLogger(__name__)

ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def _date(text: str) -> dt.date:
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d").date()
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a date like 2024-05-06"
        ) from None


def _whole_number(text: str) -> int:
    if not re.fullmatch("[0-9]+", text):
        raise argparse.ArgumentTypeError(f"{text!r} is not a whole number")
    return int(text)


def _job(name: str) -> Callable[..., DataFrame]:
    try:
        job = pkgutil.resolve_name(f"quartermill.{name}")
    except (AttributeError, ValueError):
        job = None
    if not inspect.isfunction(job) or list(inspect.signature(job).parameters)[:2] != [
        "spark",
        "landing",
    ]:
        raise argparse.ArgumentTypeError(
            f"{name!r} is not a job like plans.load_log.load_report"
        )
    return job


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse a command and its options. On invalid input, print usage and exit with status 2."""
    today = dt.date.today()
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--landing", required=True, help="folder of the tables to read"
    )
    common_parser.add_argument(
        "--store", required=True, help="folder of the tables that commands write"
    )
    common_parser.add_argument(
        "--date", type=_date, default=today, help="snapshot date; default: today"
    )
    common_parser.add_argument(
        "--site", default=SITE, help="start of the pages' addresses"
    )

    parser = argparse.ArgumentParser(
        prog="quartermill", description="Company earnings estimates on Spark."
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", dest="command", required=True
    )
    command_help = {
        "cycle": "run tickers, queue, history and daily for each of some days",
        "listings": "write the listing urls for the downloader",
        "tickers": "write the ticker snapshot of a date from its listing pages",
        "subsectors": "write the tickers of a date that have yet to report, by sub-sector",
        "queue": "write the history urls of the snapshot's stale tickers for the downloader",
        "history": "load the history of the snapshot's tickers that are not fresh",
        "backfill": "write the whole history of a dated ticker list, without the log",
        "daily": "merge current-quarter pages into the history",
        "merge-loads": "merge loads that were delivered as rows into the history",
        "compact": "drop the history's superseded rows, and print the folders that are no longer read",
        "reports": "write the wide export, the statistics and the growth report of the store's history",
        "prune": "split the history pages into a new landing folder and STORE/archive",
        "import": "add old ticker, report, history and text files to the store",
        "stats": "print the distribution of the store's figures per source and metric",
        "words": "print the most frequent words of the scraped records",
        "run": "run any other job and save its result below STORE/results",
    }
    commands = {
        name: subparsers.add_parser(name, parents=[common_parser], help=text)
        for name, text in command_help.items()
    }
    list_help = "name of a landed list, or a path with a slash"
    commands["tickers"].add_argument(
        "--sector-file", default="sectors.txt", help=list_help
    )
    commands["subsectors"].add_argument(
        "--sector-file", default="subsectors.txt", help=list_help
    )
    commands["listings"].add_argument(
        "--sector-file", default="sectors.txt", help=list_help
    )
    commands["listings"].add_argument(
        "--subsector-file", default="subsectors.txt", help=list_help
    )
    for name in ("tickers", "history", "daily"):
        commands[name].add_argument(
            "--log", help="the load log; default: STORE/load_log.parquet"
        )
    for name in ("queue", "history", "prune"):
        commands[name].add_argument(
            "--today", type=_date, default=today, help="day the window ends on"
        )
    for name in ("cycle", "queue", "history", "prune"):
        commands[name].add_argument(
            "--window", type=_whole_number, default=FRESH_DAYS, help="days of freshness"
        )
    for name in ("cycle", "daily"):
        commands[name].add_argument(
            "--days", type=_date, nargs="+", help="default: the snapshot date"
        )
    for name in ("reports", "prune"):
        commands[name].add_argument(
            "--into", required=True, help="folder for the new tables"
        )
    commands["cycle"].add_argument(
        "--keep-superseded", action="store_true", help="never compact the history"
    )
    commands["history"].add_argument(
        "--waves", type=_whole_number, default=1, help="steps to save progress in"
    )
    commands["backfill"].add_argument(
        "--suffix", help="a dated CSV list to use in place of the snapshot"
    )
    commands["import"].add_argument(
        "--files", help="folder of text files; default: the landed archive"
    )
    commands["words"].add_argument(
        "--top", type=_whole_number, default=20, help="words per field"
    )
    commands["run"].add_argument(
        "job", type=_job, help="such as plans.load_log.load_report"
    )
    return parser.parse_args(argv)


def run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Dispatch a parsed command to its job and return the result."""
    landing = args.landing
    store = args.store
    day = args.date
    result = None
    match args.command:
        case "cycle":
            days = args.days or [day]
            compact = not args.keep_superseded
            result = daily_cycle(
                spark, landing, store, days, args.window, args.site, compact
            )
        case "listings":
            sector_files = args.sector_file, args.subsector_file
            result = listing_manifest(spark, landing, store, *sector_files, args.site)
        case "tickers":
            result = ticker_snapshot_job(
                spark, landing, store, day, args.sector_file, args.log, args.site
            )
        case "subsectors":
            result = subsector_ticker_job(
                spark, landing, store, day, args.sector_file, args.site
            )
        case "queue":
            result = download_queue(
                spark, landing, day, args.site, store, args.today, args.window
            )
            result.write.mode("overwrite").parquet(
                f"{store}/download_queue.parquet/day={args.today}"
            )
        case "history":
            result = load_history(
                spark,
                landing,
                store,
                day,
                today=args.today,
                window_days=args.window,
                log_path=args.log,
                waves=max(args.waves, 1),
                site=args.site,
            )
        case "backfill":
            if args.suffix:
                snapshot_df = read_csv_snapshots(spark, store, args.suffix, day)
            else:
                snapshot_df = get_snapshot_table(spark, store).read(day)
            result = history_backfill(
                spark, landing, store, day, snapshot_df, args.site
            )
        case "daily":
            update_history(spark, landing, store, day, args.days or [day], args.log)
        case "merge-loads":
            merge_loads(read_loads(spark, landing), store)
        case "compact":
            for folder in compact_store(spark, store):
                print(folder)
        case "reports":
            result = publish_reports(spark, store, args.into, day).orderBy(
                "source", "metric", "reader"
            )
        case "prune":
            output_paths = args.into, f"{store}/archive"
            result = landed_page_retention(
                spark, landing, *output_paths, args.today, args.window
            )
        case "import":
            if args.files:
                landing = new_store_path(spark)
                land_text_files(spark, args.files, landing)
            line_store(spark, landing, store)
            result = archive_migration(spark, landing, store)
        case "stats":
            result = history_profile(spark, store).orderBy("source", "metric")
        case "words":
            result = frequent_words(spark, landing, top=args.top).orderBy(
                "field_name", "word_rank"
            )
        case "run":
            job_params = inspect.signature(args.job).parameters
            available_kwargs = {"store": store, "state": store, "day": day}
            job_kwargs = {
                name: value
                for name, value in available_kwargs.items()
                if name in job_params
            }
            result = args.job(spark, landing, **job_kwargs)
            # Jobs with a store parameter write their own output tables.
            if "store" not in job_params:
                result.write.mode("overwrite").parquet(
                    f"{store}/results/{args.job.__name__}.parquet"
                )

    if args.command in ("reports", "stats", "words"):
        print(*result.columns, sep="\t")
        for row in result.toLocalIterator():
            print(*row, sep="\t")
    return result


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in a new Spark session. Configure master, memory and partitions via ``spark-submit``."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("quartermill").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"quartermill {args.command}")
        # Optimize skewed joins even if that adds a downstream shuffle.
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Keep streaming state off the executor heap.
        .config(
            "spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE_PROVIDER
        )
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    try:
        run_command(spark, args)
    except (StageFailed, FileNotFoundError) as exc:
        logger.error("%s", exc)
        return 1
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        logger.error("%s", exc)
        return 1
    return 0


def run_initial_load(
    spark: SparkSession, landing: str, day: dt.date = dt.date(2024, 5, 7)
) -> DataFrame:
    """Bootstrap a new store by running the ``tickers`` command, then ``history`` on the resulting snapshot.

    Both append to a copy of the landed load log. Returns each ticker's outcome, history row count and
    quarter range, or an empty DataFrame if the ticker stage fails.
    """
    store = new_store_path(spark)
    log_df = spark.read.schema(schemas.LOAD_LOG).parquet(f"{landing}/load_log.parquet")
    log_df.write.parquet(f"{store}/load_log.parquet")

    common_args = ["--landing", landing, "--store", store, "--date", str(day)]
    try:
        snapshot_df = run_command(spark, parse_arguments(["tickers", *common_args]))
    except StageFailed:
        return spark.createDataFrame(
            [],
            "tic string, sector string, outcome string, reason string, n_rows bigint, "
            "first_qrt string, last_qrt string",
        )
    outcomes_df = run_command(
        spark, parse_arguments(["history", *common_args, "--today", str(day)])
    )

    history_stats_df = (
        read_current_history(spark, store)
        .groupBy("tic")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("calendar_qrt").alias("first_qrt"),
            F.max("calendar_qrt").alias("last_qrt"),
        )
    )
    return (
        snapshot_df.groupBy("tic")
        .agg(F.min("sector").alias("sector"))
        .join(outcomes_df, "tic")
        .join(history_stats_df, "tic", "left")
        .fillna({"n_rows": 0})
    )
