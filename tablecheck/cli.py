"""Command-line interface for validating tables and running the built-in jobs."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tablecheck.jobs import get_all_jobs
from tablecheck.model import PASS
from tablecheck.operators.audit_log import run_report
from tablecheck.plans import suites, volumes
from tablecheck.session import build_session
from tablecheck.sources.catalog import create_database
from tablecheck.sources.config import append_results, load_active_checks
from tablecheck.sources.frames import collect_control_rows
from tablecheck.sources.tables import CatalogTables, ParquetFolder, TableSource

_PRESETS = {"daily": suites.run_daily_suite, "extended": suites.run_extended_suite}
_JOB_OPTION_NAMES = (
    "out_dir",
    "run_date",
    "first_date",
    "last_date",
    "max_drop",
    "test_from",
    "days",
    "sql",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested command and return its exit code."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tablecheck").setLevel(logging.INFO)
    # Each failed query is already reported in one line, so suppress Spark's stack trace.
    logging.getLogger("SQLQueryContextLogger").disabled = True
    arguments = _build_parser().parse_args(argv)
    return arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tablecheck", description="Validate tables and monitor their loads on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    validate = subparsers.add_parser(
        "validate", help="validate one load day against a configuration table"
    )
    validate.add_argument(
        "--config",
        default="check_config",
        help="table of checks (default: %(default)s)",
    )
    validate.add_argument(
        "--rules",
        default="rule_catalog",
        help="rule catalog table (default: %(default)s)",
    )
    validate.add_argument(
        "--suite", choices=_PRESETS, default="extended", help="default: %(default)s"
    )
    validate.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )
    validate.add_argument(
        "--max-drop",
        type=float,
        default=volumes.MAX_DROP,
        help="allowed drop in a table's rows",
    )
    validate.add_argument(
        "--volumes", help="folder to store the verdicts on the tables' row counts in"
    )
    validate.set_defaults(command=_validate)

    validate_files = subparsers.add_parser(
        "validate-files", help="validate whole tables against JSON suite files"
    )
    validate_files.add_argument(
        "suites", nargs="+", help="suite files, folders or patterns"
    )
    validate_files.add_argument(
        "--catalog",
        help="JSON rule catalog; without one, rules go by their inline names",
    )
    validate_files.set_defaults(command=_validate_files)

    for subparser in (validate, validate_files):
        subparser.add_argument(
            "--data", help="folder of Parquet tables (default: the session's catalog)"
        )
        subparser.add_argument(
            "--results",
            required=True,
            help="table, or folder with a slash, to append records to",
        )
        subparser.add_argument(
            "--strict",
            action="store_true",
            help="exit with 1 unless every check and load passes",
        )

    subparsers.add_parser("list", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )

    run = subparsers.add_parser("run", help="run a ready-made job")
    run.add_argument(
        "job", choices=get_all_jobs(), metavar="JOB", help="a name shown by 'list'"
    )
    run.add_argument("--data", required=True, help="folder of Parquet tables")
    run.add_argument(
        "--out-dir",
        help="folder for the tables that the job maintains; required if it has any",
    )
    run.add_argument(
        "--database",
        help="catalog database in which to register the tables of --out-dir",
    )
    run.add_argument(
        "--run-date", type=date.fromisoformat, help="the load day to look at"
    )
    run.add_argument(
        "--first-date",
        type=date.fromisoformat,
        help="the first of a range of run dates",
    )
    run.add_argument(
        "--last-date", type=date.fromisoformat, help="the last of a range of run dates"
    )
    run.add_argument(
        "--max-drop", type=float, help="the allowed drop in a table's rows"
    )
    run.add_argument(
        "--test-from",
        type=date.fromisoformat,
        help="the first day that a model does not learn from",
    )
    run.add_argument(
        "--days", type=date.fromisoformat, nargs="+", help="redo only these load days"
    )
    run.add_argument("--sql", help="the query for custom_sql_check")
    run.add_argument(
        "--report",
        help="new folder to write the whole result to, instead of showing its top",
    )
    run.set_defaults(command=_run_job)
    return parser


def _validate(arguments: argparse.Namespace) -> int:
    source = _create_source(arguments, home=arguments.config.rpartition(".")[0])
    run_date = arguments.run_date
    config = _read_control_table(source, arguments.config)
    catalog = _read_control_table(source, arguments.rules)
    exit_code = _report_results(
        _PRESETS[arguments.suite](source, config, catalog, run_date).records, arguments
    )
    checks = load_active_checks(config, catalog)
    volume_run = volumes.monitor_volumes(
        source, checks, run_date, max_drop=arguments.max_drop, path=arguments.volumes
    )
    volume_run.verdicts.orderBy("table_name").show(len(checks), truncate=50)
    return exit_code or int(arguments.strict and bool(volume_run.failed_dates))


def _read_control_table(source: TableSource, name: str) -> DataFrame:
    """Read ``name`` as a Parquet path if it has a slash, a catalog table if it has a dot, or else from ``source``."""
    folder, separator, table_name = name.rstrip("/").rpartition("/")
    if separator:
        return ParquetFolder(source.spark, folder).read(
            table_name.removesuffix(".parquet")
        )
    return source.spark.table(name) if "." in name else source.read(name)


def _validate_files(arguments: argparse.Namespace) -> int:
    return _report_results(
        suites.run_json_suite(
            _create_source(arguments), arguments.suites, arguments.catalog
        ).records,
        arguments,
    )


def _create_source(
    arguments: argparse.Namespace, home: str | None = None
) -> TableSource:
    spark = build_session()
    return (
        ParquetFolder(spark, arguments.data)
        if arguments.data
        else CatalogTables(spark, home)
    )


def _report_results(audit_df: DataFrame, arguments: argparse.Namespace) -> int:
    append_results(audit_df, arguments.results)
    status_counts = dict(collect_control_rows(audit_df.groupBy("rule_status").count()))
    report_df = (
        run_report(audit_df)
        .drop("query_id", "run_date")
        .orderBy("table_name", "column_name", "rule_type")
    )
    report_df.show(sum(status_counts.values()), truncate=50)
    print(
        ", ".join(
            f"{count} {status}" for status, count in sorted(status_counts.items())
        )
        or "No check ran"
    )
    return int(arguments.strict and set(status_counts) != {PASS})


def _list_jobs(_: argparse.Namespace) -> int:
    for name, job in get_all_jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run_job(arguments: argparse.Namespace) -> int:
    job = get_all_jobs()[arguments.job]
    options = {
        name: value
        for name in _JOB_OPTION_NAMES
        if (value := getattr(arguments, name)) is not None
    }
    parameters = inspect.signature(job).parameters
    if unsupported_options := sorted(options.keys() - parameters.keys()):
        raise SystemExit(
            f"{arguments.job} takes no --{unsupported_options[0].replace('_', '-')}"
        )
    if "out_dir" in parameters and arguments.out_dir is None:
        raise SystemExit(
            f"{arguments.job} needs --out-dir, so that its next run finds what this one stores"
        )
    if arguments.database and arguments.out_dir is None:
        raise SystemExit(f"{arguments.job} stores nothing to register in a --database")
    if "database" in parameters:
        options["database"] = arguments.database
    spark = build_session()
    result_df = job(spark, arguments.data, **options)
    if arguments.database:
        create_database(spark, arguments.database, arguments.out_dir)
        output_folder = ParquetFolder(spark, arguments.out_dir)
        for name in output_folder.stored_tables():
            output_folder.register(name, arguments.database)
    if arguments.report:
        result_df.write.parquet(arguments.report)
    else:
        result_df.show(truncate=50)
    return 0
