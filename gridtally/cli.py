"""Run the jobs from a shell."""

import argparse
import inspect
import logging
import os
import time
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from gridtally.plans.ingest import backfill
from gridtally.plans.ingest.export import export_readings
from gridtally.plans.ingest.store import ReadingStore
from gridtally.plans.reports import all_countries, annual, monthly
from gridtally.plans.reports.inputs import (
    FileChoice,
    Format,
    LandingFolder,
    Mode,
    is_text_mode,
)
from gridtally.queries import QUERIES, STREAMS, SUBJECTS
from gridtally.schema import FIELD_NAMES
from gridtally.session import build_session
from gridtally.sinks.http_points import HttpPointClient
from gridtally.sinks.points import ClientSink, FolderSink, PointSink, Target
from gridtally.sources.folders import read_text_folder, stream_text_folder
from gridtally.sources.warehouse import READINGS
from gridtally.streaming.landing import LiveIngest

logger = logging.getLogger(__name__)

TOKEN_ENV_VAR = "GRIDTALLY_POINTS_TOKEN"


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the arguments, then start Spark and run the command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "describe":
        print(_build_description(args.name))
        return
    if error := _get_argument_error(args):
        parser.error(error)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("gridtally").setLevel(logging.INFO)
    start_time = time.monotonic()
    args.run(SparkSession.getActiveSession() or build_session(args.master), args)
    logger.info("%s finished in %.1f s", args.command, time.monotonic() - start_time)


def _annual(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write each country's yearly zone statistics."""
    sink = _create_point_sink(spark, args)
    annual.run(
        spark, args.input, args.output, args.mode, args.format, args.save_points, sink
    )


def _monthly(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write one country's monthly means and its highest and lowest months."""
    options = {
        "sink": _create_point_sink(spark, args),
        "country": args.country,
        "strict": args.strict,
    }
    monthly.run(
        spark,
        args.input,
        args.output,
        args.mode,
        args.format,
        args.save_points,
        **options,
    )


def _all_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write both reports for every country, skipping files that are already up to date."""
    all_countries.run(spark, args.input, args.format, args.output).orderBy(
        "file_name"
    ).show()


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load every CSV file in a folder into a Parquet store, replacing earlier loads of it."""
    store = ReadingStore(spark, args.output)
    store.load(read_text_folder(spark, args.input))
    store.ledger().groupBy("is_refused").sum("n_loaded", "n_rejected").show()


def _recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recover repairable records from a Parquet store's quarantine and count the rest."""
    store = ReadingStore(spark, args.input)
    store.recover()
    store.quarantine().groupBy("reason").count().show()


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load new CSV files into a Parquet store, once or at intervals."""
    job = LiveIngest(spark, args.output)
    job.start(stream_text_folder(spark, args.input), args.every).awaitTermination()


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export readings as standard CSV files per country and year."""
    readings = LandingFolder(spark, args.input).table(
        args.format, FIELD_NAMES, FileChoice()
    )
    print(export_readings(readings, args.output).location())


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill time-series points from the current hourly readings in the warehouse tables."""
    target = Target(backfill.TARGET.name, args.retention_days)
    backfill.backfill(
        READINGS.read(spark, args.input), _create_point_sink(spark, args), target
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the warehouse tables, resuming from its last checkpoint."""
    job = STREAMS[args.name](spark, args.output)
    job.start(job.source.stream(spark, args.input), args.every).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on the warehouse tables, and show or save its rows."""
    options = {"output_dir": args.output} if args.output else {}
    result = QUERIES[args.name](spark, args.input, **options)
    if args.save_rows:
        result.write.parquet(args.save_rows)
    else:
        result.show(truncate=False)


def _build_description(query_name: str | None) -> str:
    if query_name:
        return inspect.getdoc(QUERIES[query_name])
    lines = []
    for subject, queries in SUBJECTS.items():
        lines.append(subject)
        lines += [
            f"  {query.__name__}: {query.__doc__.splitlines()[0]}" for query in queries
        ]
    return "\n".join(lines)


def _create_point_sink(spark: SparkSession, args: argparse.Namespace) -> PointSink:
    if args.points_url:
        token = os.environ[TOKEN_ENV_VAR]
        return ClientSink(HttpPointClient(args.points_url, args.points_org, token))
    return FolderSink(spark, args.points_dir or f"{args.output}/points")


def _get_argument_error(args: argparse.Namespace) -> str | None:
    """Return an error message if the argument combination is invalid, otherwise None."""
    if "mode" in args:
        try:
            is_text_mode(args.mode, args.format)
        except ValueError as error:
            return str(error)
        if (args.points_url or args.points_dir) and not args.save_points:
            return "--points-url and --points-dir need --save-points"
    if getattr(args, "points_url", None) and not (
        args.points_org and TOKEN_ENV_VAR in os.environ
    ):
        return f"--points-url needs --points-org and a token in ${TOKEN_ENV_VAR}"
    if args.command == "query" and args.output and not _writes_files(args.name):
        return (
            f"{args.name} writes no files of its own; use --save-rows to keep its rows"
        )
    return None


def _writes_files(query_name: str) -> bool:
    return "output_dir" in inspect.signature(QUERIES[query_name]).parameters


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gridtally", description=__doc__)
    parser.add_argument("--master", help="Spark master, if not set by spark-submit")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, has_output: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("--input", required=True, help="folder to read")
        if has_output:
            subparser.add_argument("--output", required=True, help="folder to write")
        return subparser

    annual_cmd = add_command("annual", _annual)
    monthly_cmd = add_command("monthly", _monthly)
    for report_cmd in (annual_cmd, monthly_cmd):
        report_cmd.add_argument(
            "--mode", choices=[mode.value for mode in Mode], required=True
        )
        report_cmd.add_argument(
            "--save-points",
            action="store_true",
            help="also deliver points (to OUTPUT/points)",
        )
        _add_point_options(report_cmd, required=False)
    monthly_cmd.add_argument(
        "--country", default=monthly.DEFAULT_COUNTRY, help="two capitals"
    )
    monthly_cmd.add_argument(
        "--strict", action="store_true", help="require all four measures"
    )
    all_reports_cmd = add_command("all-reports", _all_reports)
    export_cmd = add_command("export", _export)
    for subparser in (annual_cmd, monthly_cmd, all_reports_cmd, export_cmd):
        subparser.add_argument(
            "--format", choices=[fmt.value for fmt in Format], default="csv"
        )

    add_command("ingest", _ingest)
    add_command("recover", _recover, has_output=False)
    watch_cmd = add_command("watch", _watch)
    stream_cmd = add_command("stream", _stream)
    stream_cmd.add_argument(
        "name", choices=STREAMS, metavar="NAME", help="one of: %(choices)s"
    )
    for subparser in (watch_cmd, stream_cmd):
        subparser.add_argument(
            "--every", help="keep running at this interval, such as '5 minutes'"
        )

    backfill_cmd = add_command("backfill", _backfill, has_output=False)
    backfill_cmd.add_argument(
        "--retention-days", type=int, default=0, help="0 keeps points for ever"
    )
    _add_point_options(backfill_cmd, required=True)

    query_cmd = add_command("query", _query, has_output=False)
    query_cmd.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see `gridtally describe`"
    )
    query_cmd.add_argument(
        "--output", help="folder for the files and tables that the query writes"
    )
    query_cmd.add_argument(
        "--save-rows", metavar="FOLDER", help="new folder for the rows, as Parquet"
    )

    describe_cmd = subparsers.add_parser(
        "describe", help="List the named queries, or explain one."
    )
    describe_cmd.add_argument("name", choices=QUERIES, metavar="NAME", nargs="?")
    return parser


def _add_point_options(parser: argparse.ArgumentParser, required: bool) -> None:
    sink_group = parser.add_mutually_exclusive_group(required=required)
    sink_group.add_argument("--points-dir", help="folder for the points")
    sink_group.add_argument(
        "--points-url", help=f"database for the points; token in ${TOKEN_ENV_VAR}"
    )
    parser.add_argument("--points-org", help="organisation in that database")
