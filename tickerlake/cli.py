"""Command-line interface. Run `python -m tickerlake <job> --help` for each job's usage."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickerlake.functions.values import DATE_FORMATS
from tickerlake.plans import archive_history, conversion, daily_loads, ingest, lake
from tickerlake.registry import discover_queries
from tickerlake.session import session_builder
from tickerlake.sinks.writers import ERROR_IF_EXISTS, SAVE_MODES, write_parquet
from tickerlake.sources.archives import check_archives, list_archives
from tickerlake.sources.tables import read_companies, read_prices
from tickerlake.streaming import inboxes, loading, monitoring, standing


def _parse_writer_option(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


_STREAMS = {
    "price-files": loading.PriceFileLoader,
    "enrich": loading.PriceEnricher,
    "upsert": standing.PriceUpserter,
    "yearly-progress": standing.YearlyStatsAggregator,
    "industry-totals": standing.IndustryTotals,
    "price-jumps": standing.PriceJumpAlerts,
    "late-arrivals": monitoring.ArrivalMonitor,
}

_ARGUMENTS = {
    "--source_dir": dict(required=True, help="folder to read, as a path or URI"),
    "--data_dir": dict(default=".", help="folder of the exchange's stored tables"),
    "--dest": dict(required=True, help="folder to write"),
    "--output": dict(required=True, help="name of the table to publish"),
    "--mode": dict(
        choices=SAVE_MODES, default=ERROR_IF_EXISTS, help="if the output exists"
    ),
    "--option": dict(
        action="append",
        default=[],
        type=_parse_writer_option,
        metavar="KEY=VALUE",
        help="a writer option, such as path=... or format=...",
    ),
    "--connector": dict(help="deliver to a warehouse through this Spark data source"),
    "--partition_by": dict(
        nargs="+", default=(), metavar="COLUMN", help="columns to split by"
    ),
    "--keep_date": dict(action="store_true", help="keep each row's date"),
    "--wide_types": dict(action="store_true", help="keep numbers at 64 bits"),
    "--footers_only": dict(
        action="store_true", help="do not check the files' pages for damage"
    ),
    "--problems_dir": dict(help="folder for the list of inputs that were left out"),
    "--view": dict(help="catalog name under which to show a stream's table"),
    "--namespace": dict(
        default="lake", help="prefix of each dataset's catalog namespace"
    ),
    "--per_dataset": dict(
        action="store_true", help="treat each subfolder as a dataset"
    ),
    "--no_register": dict(
        action="store_true", help="write the tables without naming them"
    ),
    "--overwrite": dict(action="store_true", help="replace existing copies"),
    "--date_formats": dict(
        nargs="+", default=DATE_FORMATS, help="Spark datetime patterns"
    ),
    "--every": dict(
        help="keep running, with a batch at this interval, such as '1 minute'"
    ),
    "query": dict(
        choices=sorted(discover_queries()), metavar="QUERY", help="one of: %(choices)s"
    ),
    "stream": dict(choices=list(_STREAMS)),
}


def _publish_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a folder's Parquet price files, join its metadata file and publish the history."""
    forwarded_args = "mode per_dataset keep_date wide_types problems_dir partition_by connector".split()
    options = {name: getattr(args, name) for name in forwarded_args} | dict(args.option)
    verify_pages = not args.footers_only
    lake.publish_history(
        spark, args.source_dir, args.output, verify_pages=verify_pages, **options
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store each CSV of each dataset's newest intact zip as Parquet, and register the tables."""
    members = check_archives(list_archives(spark, args.source_dir))
    ingest.ingest_members(
        members, args.dest, None if args.no_register else args.namespace
    )


def _replay_loads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply all downloads that the lake has not seen, oldest first, and record what each did."""
    members = check_archives(list_archives(spark, args.source_dir))
    load_log = daily_loads.replay_daily_loads(members, args.dest, args.namespace)
    load_log.groupBy("action").count().show()


def _land_raw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Put the one CSV of each single-file dataset in the raw zone, and register it."""
    members = check_archives(list_archives(spark, args.source_dir))
    ingest.land_raw_members(members, args.dest, args.namespace)


def _archives_to_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder of stock archives into the lake and publish their history."""
    archives = list_archives(spark, args.source_dir)
    options = dict(args.option)
    archive_history.archives_to_history(
        archives, args.dest, args.output, args.mode, **options
    )


def _convert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert dataset folders of CSV files to Parquet, resuming where an earlier run stopped."""
    files = conversion.csv_dir_to_parquet(spark, args.source_dir, args.dest)
    files.groupBy("status").count().show()


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the price files whose dates are mistyped, with the declared schema and real dates."""
    lake.repair_schema(
        spark, args.source_dir, args.dest, args.date_formats, args.overwrite
    )


def _register(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register a lake's Parquet files as external tables."""
    lake.register_lake(spark, args.source_dir, args.namespace).groupBy(
        "status"
    ).count().show()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite a lake's small price files as one table of large files."""
    lake.compact_lake(spark, args.source_dir, args.dest)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a data folder and write its result as Parquet."""
    write_parquet(
        discover_queries()[args.query](spark, args.data_dir), args.dest, args.mode
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the tables under a folder current from the files that arrive in another."""
    job_class, options = _STREAMS[args.stream], {}
    if job_class in (loading.PriceEnricher, standing.IndustryTotals):
        options["companies"] = read_companies(spark, args.data_dir)
    job = job_class(spark, args.dest, output=args.view, **options)
    if job_class is standing.YearlyStatsAggregator:
        job.start_from(read_prices(spark, args.data_dir))
    read_stream = (
        inboxes.watch_files
        if job_class is loading.PriceFileLoader
        else inboxes.watch_feed
    )
    job.start(read_stream(spark, args.source_dir), args.every).awaitTermination()


_JOBS = {
    "publish-history": (
        _publish_history,
        "--source_dir --output --mode --per_dataset --connector --option --partition_by "
        "--keep_date --wide_types --footers_only --problems_dir",
    ),
    "ingest": (_ingest, "--source_dir --dest --namespace --no_register"),
    "replay-loads": (_replay_loads, "--source_dir --dest --namespace"),
    "land-raw": (_land_raw, "--source_dir --dest --namespace"),
    "archives-to-history": (
        _archives_to_history,
        "--source_dir --dest --output --mode --option",
    ),
    "convert": (_convert, "--source_dir --dest"),
    "repair": (_repair, "--source_dir --dest --date_formats --overwrite"),
    "register": (_register, "--source_dir --namespace"),
    "compact": (_compact, "--source_dir --dest"),
    "query": (_query, "query --data_dir --dest --mode"),
    "stream": (_stream, "stream --source_dir --dest --data_dir --every --view"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="tickerlake", description="Daily stock prices on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, (handler, arguments) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    args.run(session_builder(f"tickerlake {args.job}").getOrCreate(), args)
