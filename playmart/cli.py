"""Build, maintain and query the warehouse of a music streaming app."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from playmart.catalog import all_jobs
from playmart.maintenance.exports import publish_tables
from playmart.plans.etl import StepResult, load_star_schema, run_etl
from playmart.plans.staging import RejectedDeliveryError
from playmart.sources.folders import read_log_folder, read_song_folder
from playmart.sources.json_paths import read_paths_from_file
from playmart.storage.tables import ConcurrentWriteError, TableNotFoundError
from playmart.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Exit codes. A scheduler should alert on both, but not retry a completed load: that would stage the data twice.
EXIT_FAILURE = 1
EXIT_REJECTED_DELIVERIES = 3

# Unattended runs need neither the Spark UI nor Python call-site capture for every column expression.
_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    try:
        return args.command(args) or 0
    except (
        AnalysisException,
        RejectedDeliveryError,
        TableNotFoundError,
        ConcurrentWriteError,
    ) as error:
        logger.error("%s", error)
        return EXIT_FAILURE


def create_parser(program: str, description: str) -> argparse.ArgumentParser:
    """Create a parser with the `--conf` option for `get_spark_session` and support for `@file` arguments."""
    parser = argparse.ArgumentParser(
        prog=program, description=description, fromfile_prefix_chars="@"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    return parser


def get_spark_session(args: argparse.Namespace) -> SparkSession:
    spark_conf = _SESSION_DEFAULTS | dict(
        setting.partition("=")[::2] for setting in args.conf
    )
    return SparkSession.builder.appName("playmart").config(map=spark_conf).getOrCreate()


def add_output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="how many rows to print otherwise"
    )


def output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def _reset(args: argparse.Namespace) -> None:
    """Drop and recreate the staging and star-schema tables."""
    _open_warehouse(args).reset()


def _load(args: argparse.Namespace) -> int:
    """Stage directories of JSON logs and songs, then insert new rows into the star schema."""
    warehouse = _open_warehouse(args)
    spark = warehouse.spark
    sources = [
        read_log_folder(
            spark,
            args.logs,
            read_paths_from_file(spark, args.log_paths),
            args.delivery_pattern,
        ),
        read_song_folder(spark, args.songs, args.delivery_pattern, args.song_lines),
    ]
    results = run_etl(
        warehouse,
        sources,
        reset=args.reset,
        resume=args.resume,
        strict=args.strict,
        since=args.since,
    )
    return _report_outcomes(results)


def _insert(args: argparse.Namespace) -> int:
    """Insert new rows from staging into the star schema, without loading any files."""
    return _report_outcomes(load_star_schema(_open_warehouse(args), since=args.since))


def _sql(args: argparse.Namespace) -> None:
    """Run a Spark SQL query over the tables of a warehouse."""
    warehouse = _open_warehouse(args)
    warehouse.register_views()
    output_result(warehouse.spark.sql(args.query), args)


def _run(args: argparse.Namespace) -> None:
    """Run a built-in job."""
    job = all_jobs()[args.job]
    job_kwargs = {
        name: value for name in ("location", "cutoff") if (value := getattr(args, name))
    }
    for name in job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{args.job} takes no --{name}")
    output_result(job(get_spark_session(args), args.data, **job_kwargs), args)
    if args.location:
        Warehouse(get_spark_session(args), args.location).reclaim()


def _publish(args: argparse.Namespace) -> None:
    """Export the current tables as plain Parquet under `published` and register them in the catalog."""
    publish_tables(_open_warehouse(args), args.database)


def _list_unused(args: argparse.Namespace) -> None:
    """List orphaned directories left by drops, overwrites and incomplete writes. Nothing is deleted."""
    for folder in _open_warehouse(args).unused_folders():
        print(folder)


def _list_jobs(_: argparse.Namespace) -> None:
    """List the built-in jobs."""
    print(
        "\n".join(
            f"{name:28}{inspect.getdoc(job).splitlines()[0]}"
            for name, job in all_jobs().items()
        )
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = create_parser("playmart", __doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for argument in positional_args:
            subparser.add_argument(argument)
        return subparser

    add_command("reset", _reset, "warehouse")
    load = add_command("load", _load, "warehouse")
    load.add_argument(
        "--logs",
        required=True,
        help="folder of activity logs, one JSON object per line",
    )
    load.add_argument(
        "--log-paths",
        required=True,
        help='file of the form {"jsonpaths": ["$.artist", ...]}',
    )
    load.add_argument(
        "--songs",
        required=True,
        help="folder of song metadata, one JSON object per file",
    )
    load.add_argument(
        "--song-lines",
        action="store_true",
        help="the song files hold one object per line instead",
    )
    load.add_argument(
        "--delivery-pattern",
        help="regular expression whose group finds a delivery's number in a path",
    )
    load.add_argument("--reset", action="store_true", help="empty the warehouse first")
    load.add_argument(
        "--resume",
        action="store_true",
        help="finish the latest run instead of starting one",
    )
    load.add_argument(
        "--strict", action="store_true", help="end the run at a refused delivery"
    )
    for subparser in (load, add_command("insert", _insert, "warehouse")):
        subparser.add_argument(
            "--since",
            type=date.fromisoformat,
            help="earlier runs saw all staging before this day",
        )
    sql = add_command("sql", _sql, "warehouse", "query")
    run = add_command("run", _run)
    run.add_argument("job", choices=all_jobs(), metavar="job")
    run.add_argument("data", help="a warehouse, or a folder of Parquet tables")
    run.add_argument(
        "--location",
        help="the warehouse to write to; by default a new one in scratch storage",
    )
    run.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help="for models: the day before which they learn",
    )
    publish = add_command("publish", _publish, "warehouse")
    publish.add_argument(
        "--database",
        default="playmart",
        help="the catalog database for the external tables",
    )
    add_command("jobs", _list_jobs)
    add_command("unused", _list_unused, "warehouse")
    for subparser in (sql, run):
        add_output_options(subparser)
    return parser


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(get_spark_session(args), args.warehouse)


def _report_outcomes(results: Sequence[StepResult]) -> int:
    for result in results:
        null_summary = (
            f", {result.null_rows} without {' or '.join(result.null_columns)}"
            if result.null_rows
            else ""
        )
        rejection_summary = (
            f", {result.refused_deliveries} deliveries refused"
            if result.refused_deliveries
            else ""
        )
        print(
            f"{result.table.name:16}{result.status:9}{result.offered_rows} rows{null_summary}{rejection_summary}"
        )
    if any(result.status != "ok" for result in results):
        return EXIT_FAILURE
    return (
        EXIT_REJECTED_DELIVERIES
        if any(result.refused_deliveries for result in results)
        else 0
    )
