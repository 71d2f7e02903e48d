"""Command-line interface. Run `python -m rentfold --help` to list the commands."""

import inspect
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rentfold.errors import DataCheckError, RentfoldError, SettingsError
from rentfold.period import DEFAULT_PERIOD, Period
from rentfold.plans.close import STAGES, MonthlyClose
from rentfold.plans.curated.lake import LAKE_TABLE, publish_to_lake, register_lake
from rentfold.plans.ingest.manifest import (
    check_csv_folder,
    check_raw_tables,
    read_manifest,
)
from rentfold.plans.mart.exports import export_reports
from rentfold.plans.mart.lake_check import verify_lake
from rentfold.plans.mart.model import Mart
from rentfold.plans.mart.reconcile import verify_mart
from rentfold.plans.mart.reports import energy_by_month
from rentfold.plans.mart.sync import sync_database, verify_database
from rentfold.queries import QUERIES
from rentfold.runtime import Scratch, build_session, new_run_id
from rentfold.sources.database import Database
from rentfold.sources.layout import Layout
from rentfold.sources.mart_tables import DIM_PROPERTY, FACTS

PREVIEW_ROWS = 20

_FOLDER_VALIDATORS = {"csv": check_csv_folder, "parquet": check_raw_tables}


def _period(text: str) -> Period:
    first_month, _, last_month = text.partition("..")
    try:
        return Period.of(first_month, last_month or first_month)
    except ValueError as error:
        raise ArgumentTypeError(
            f"expected months like 2026-01..2026-06: {error}"
        ) from error


def _load_mart(spark: SparkSession, out_dir: str) -> Mart:
    mart = Mart(spark, Layout(out_dir).mart)
    if not mart.version:
        raise SettingsError(f"No mart has been loaded under {out_dir}.")
    return mart


def _get_configured_database(spark: SparkSession) -> Database:
    database = Database.from_settings(spark)
    if not database:
        raise SettingsError(
            "Set RENTFOLD_JDBC_URL or spark.rentfold.jdbc.url to the reporting database."
        )
    return database


def _write_or_show(df: DataFrame, path: str | None = None) -> None:
    if path:
        df.write.parquet(path)
    else:
        df.show(PREVIEW_ROWS, truncate=False)


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Check the five raw extracts and write their manifest."""
    layout = Layout(options.out)
    with Scratch(spark) as scratch:
        _FOLDER_VALIDATORS[options.raw_format](
            spark, options.raw, scratch
        ).write_manifest(layout)
    _write_or_show(read_manifest(spark, layout))


def close(spark: SparkSession, options: Namespace) -> None:
    """Run the monthly close, or some of its stages: validate, curate, load, verify and export."""
    layout = Layout(options.out, options.staging_format)
    run_id = options.run_id or new_run_id()
    stages = options.stage or STAGES
    period = options.months or DEFAULT_PERIOD
    validator = _FOLDER_VALIDATORS[options.raw_format]
    MonthlyClose(spark, options.raw, layout, period, run_id, validator).run(stages)
    print(f"Run {run_id} finished: {', '.join(stages)}")


def verify(spark: SparkSession, options: Namespace) -> None:
    """Compare the mart with the curated table, and fail unless every row matches."""
    layout = Layout(options.out)
    result = verify_mart(spark, layout, options.months or DEFAULT_PERIOD)
    if not result.passed:
        raise DataCheckError(f"{result}; see {layout.findings}.")
    print(result)


def export(spark: SparkSession, options: Namespace) -> None:
    """Export the five business reports and the mart's constraints as CSV."""
    mart = _load_mart(spark, options.out)
    period = options.months or DEFAULT_PERIOD
    _write_or_show(
        export_reports(
            mart.table(FACTS), mart.table(DIM_PROPERTY), Layout(options.out), period
        )
    )


def publish(spark: SparkSession, options: Namespace) -> None:
    """Publish the curated table to the lake and register it in the catalog."""
    publish_to_lake(spark, Layout(options.out), options.lake, options.table)
    _write_or_show(energy_by_month(spark.table(options.table)).orderBy("month"))


def check_lake(spark: SparkSession, options: Namespace) -> None:
    """Compare the lake table with the mart, and fail unless every month of the period matches."""
    if not spark.catalog.tableExists(options.table):
        if not options.lake:
            raise SettingsError(
                f"The catalog has no table {options.table}; name its folder with --lake."
            )
        register_lake(spark, options.lake, options.table)
    layout = Layout(options.out)
    result = verify_lake(spark, layout, options.table, options.months or DEFAULT_PERIOD)
    if not result.passed:
        raise DataCheckError(f"{result}; see {layout.lake_comparison}.")
    print(result)


def sync(spark: SparkSession, options: Namespace) -> None:
    """Upsert the mart into the reporting database."""
    database = _get_configured_database(spark)
    print(
        sync_database(
            _load_mart(spark, options.out).tables(),
            database,
            Layout(options.out),
            options.resend,
        )
    )


def check_database(spark: SparkSession, options: Namespace) -> None:
    """Compare the reporting database with the curated table, and fail unless it matches and enforces constraints."""
    layout = Layout(options.out)
    result = verify_database(
        _get_configured_database(spark), layout, options.months or DEFAULT_PERIOD
    )
    if not result.passed:
        raise DataCheckError(f"{result}; see {layout.database.findings}.")
    print(result)


def unused(spark: SparkSession, options: Namespace) -> None:
    """List the folders of the mart's earlier versions, for a retention job. Nothing is removed."""
    sys.stdout.write(
        "".join(f"{path}\n" for path in _load_mart(spark, options.out).unused_folders())
    )


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run SQL over mart_dim_property, mart_dim_month, mart_fact_property_month and portfolio_dashboard."""
    _load_mart(spark, options.out).register_views()
    _write_or_show(spark.sql(options.statement), options.save)


def run(spark: SparkSession, options: Namespace) -> None:
    """Run a query or job by name on the tables of a data folder."""
    query = QUERIES[options.name]
    kwargs = {
        name: value
        for name, value in (("period", options.months), ("out_dir", options.out))
        if value
    }
    if unsupported_args := kwargs.keys() - inspect.signature(query).parameters.keys():
        raise SettingsError(
            f"{options.name} takes no {' and no '.join(sorted(unsupported_args))}."
        )
    _write_or_show(query(spark, options.data, **kwargs), options.save)


_ARGUMENTS = {
    "name": {
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "one of the names that the list command prints",
    },
    "statement": {"help": "a Spark SQL query"},
    "--raw": {"help": "folder with the five extracts"},
    "--raw-format": {
        "choices": _FOLDER_VALIDATORS,
        "default": "csv",
        "help": "<source>.csv or raw_<source>.parquet",
    },
    "--data": {"help": "folder with the input tables, each called <name>.parquet"},
    "--out": {
        "help": "output folder; a rerun on the same folder replaces or resumes its results"
    },
    "--lake": {"help": "root folder of the lake"},
    "--table": {"default": LAKE_TABLE, "help": "name to register in the catalog"},
    "--months": {
        "type": _period,
        "metavar": "FIRST..LAST",
        "help": "reporting period, such as 2026-01..2026-06",
    },
    "--stage": {
        "choices": STAGES,
        "action": "append",
        "help": "run only this stage; may be repeated",
    },
    "--run-id": {"help": "name of the run; give that of a stopped run to resume it"},
    "--staging-format": {
        "choices": ("parquet", "csv"),
        "default": "parquet",
        "help": "for staging and quarantine",
    },
    "--resend": {
        "action": "store_true",
        "help": "send all months, not only those that changed since the last sync",
    },
    "--save": {
        "metavar": "PATH",
        "help": "write the whole result to a new Parquet folder in place of a preview",
    },
}

# (command handler, required arguments, optional arguments)
_COMMANDS = [
    (ingest, ["--raw", "--out"], ["--raw-format"]),
    (
        close,
        ["--raw", "--out"],
        ["--months", "--stage", "--run-id", "--raw-format", "--staging-format"],
    ),
    (verify, ["--out"], ["--months"]),
    (export, ["--out"], ["--months"]),
    (publish, ["--out", "--lake"], ["--table"]),
    (check_lake, ["--out"], ["--months", "--table", "--lake"]),
    (sync, ["--out"], ["--resend"]),
    (check_database, ["--out"], ["--months"]),
    (unused, ["--out"], []),
    (sql, ["statement", "--out"], ["--save"]),
    (run, ["name", "--data"], ["--months", "--out", "--save"]),
]


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="rentfold", description="Monthly reporting for a property portfolio."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or all local cores",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, required, optional in _COMMANDS:
        command_name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            command_name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in required:
            subparser.add_argument(name, **_ARGUMENTS[name]).required = True
        for name in optional:
            subparser.add_argument(name, **_ARGUMENTS[name])
    subparsers.add_parser(
        "list", help="List the queries and jobs that the run command takes."
    ).set_defaults(command=None)
    return parser


def _list_queries() -> None:
    width = max(map(len, QUERIES))
    summaries = {
        name: inspect.getdoc(query).splitlines()[0] for name, query in QUERIES.items()
    }
    sys.stdout.write(
        "".join(f"{name:{width}}  {summary}\n" for name, summary in summaries.items())
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. If the job rejects its input or settings, print the error to stderr and return 1."""
    options = build_parser().parse_args(argv)
    if options.command is None:
        _list_queries()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rentfold").setLevel(logging.INFO)
    try:
        options.command(
            SparkSession.getActiveSession() or build_session(options.master), options
        )
    except RentfoldError as error:
        print(f"rentfold: {error}", file=sys.stderr)
        return 1
    return 0
