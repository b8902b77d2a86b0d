"""End-to-end validation runs: the three preset suites, resumable runs and backfills."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.functions.columns import to_load_date
from tablecheck.functions.rules import ROW_RULES, Rules
from tablecheck.model import (
    CUSTOM_SQL,
    DUPLICATE_CHECK,
    LOAD_DATE,
    MIN_LENGTH_CHECK,
    NULL_CHECK,
    RANGE_CHECK,
    Check,
)
from tablecheck.operators.duplicates import count_duplicate_rows_per_day
from tablecheck.operators.row_checks import (
    RowChecks,
    check_metrics,
    add_threshold_verdict,
)
from tablecheck.plans.measure import RunOptions, measure_targets
from tablecheck.plans.records import (
    CHECK_RECORD_SCHEMA,
    add_duplicate_breach_detail,
    new_run_id,
    build_audit_records,
)
from tablecheck.plans.targets import bind_targets, group_checks_by_table
from tablecheck.schemas import DAILY_VERDICT
from tablecheck.sources import suite_files
from tablecheck.sources.config import append_results, load_active_checks
from tablecheck.sources.daily import DatePartitionedTable
from tablecheck.sources.frames import (
    conform_to_schema,
    collect_control_rows,
    create_local_df,
    union_all,
)
from tablecheck.sources.tables import CatalogTables, TableSource, scan_load_days
from tablecheck.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

BASIC_ROW_TYPES = (NULL_CHECK, RANGE_CHECK, MIN_LENGTH_CHECK)


@dataclass(frozen=True)
class SuiteRun:
    """A completed run. ``records`` holds ``check_id`` and the audit columns, ready for ``append_results``."""

    run_id: str
    records: DataFrame
    skipped_tables: list[str]


def run_checks(
    source: TableSource, checks: Iterable[Check], options: RunOptions
) -> SuiteRun:
    """Run checks of any type. A broken check is recorded as ``ERROR`` and does not affect the others."""
    targets = bind_targets(source, checks, options.run_date, options.rules)
    run_id = new_run_id()
    outcome_groups = measure_targets(source.spark, targets, options, run_id)
    outcomes = sorted(
        (outcome for group in outcome_groups for outcome in group),
        key=lambda outcome: outcome.check.check_id,
    )
    skipped_tables = [
        target.name for target, group in zip(targets, outcome_groups) if not group
    ]
    return SuiteRun(
        run_id,
        build_audit_records(source.spark, outcomes, options, run_id),
        skipped_tables,
    )


def run_daily_suite(
    source: TableSource, config: DataFrame, catalog: DataFrame, run_date: date
) -> SuiteRun:
    """Validate one load date with the null, range, minimum length and duplicate checks, counting duplicate keys."""
    basic_checks = []
    for check in load_active_checks(config, catalog):
        if check.rule_type in (*BASIC_ROW_TYPES, DUPLICATE_CHECK):
            basic_checks.append(check)
        else:
            log.warning(
                "Skipping check %s: the daily suite does not run %s",
                check.check_id,
                check.rule_type,
            )
    return run_checks(source, basic_checks, RunOptions(run_date))


def run_extended_suite(
    source: TableSource,
    config: DataFrame,
    catalog: DataFrame,
    run_date: date,
    rules: Rules = ROW_RULES,
) -> SuiteRun:
    """Validate one load date with every active check, counting all rows that have a duplicate key."""
    options = RunOptions(run_date, count_duplicate_rows=True, rules=rules)
    return run_checks(source, load_active_checks(config, catalog), options)


def run_installed_suite(
    spark: SparkSession, config: str, catalog: str, results: str, run_date: date
) -> SuiteRun:
    """Run the daily suite from control tables registered in the catalog, and append its records to ``results``.

    Targets are also catalog tables, resolved in the configuration table's schema first, then in the check's.
    """
    source = CatalogTables(spark, home=config.rpartition(".")[0])
    run = run_daily_suite(source, spark.table(config), spark.table(catalog), run_date)
    append_results(run.records, results)
    return run


def run_json_suite(
    source: TableSource, suite_paths: Sequence[str], catalog_path: str | None = None
) -> SuiteRun:
    """Validate whole tables against suite files. The records also include ``file_name`` and ``rule_no``.

    Column rules support null, range and minimum length checks. Table rules support duplicate checks,
    which count duplicate keys. A suite's active flag is recorded but not used for filtering.
    """
    spark = source.spark
    catalog = suite_files.parse_rule_catalog(
        suite_files.read_documents(spark, [catalog_path] if catalog_path else [])
    )
    documents = suite_files.read_documents(spark, suite_paths)
    suite_files.report_unparsable(documents)
    rules = []
    for rule in suite_files.load_json_suite(documents, catalog):
        if rule.check.rule_type in (
            (DUPLICATE_CHECK,) if rule.is_table_rule else BASIC_ROW_TYPES
        ):
            rules.append(rule)
        else:
            log.warning(
                "Skipping rule %s of %s: type %s",
                rule.rule_no,
                rule.file_name,
                rule.check.rule_type,
            )

    run = run_checks(
        source, [rule.check for rule in rules], RunOptions(date_column=None)
    )
    rule_locations = (
        {"check_id": r.check.check_id, "file_name": r.file_name, "rule_no": r.rule_no}
        for r in rules
    )
    locations_df = create_local_df(
        spark, rule_locations, "check_id BIGINT, file_name STRING, rule_no INT"
    )
    return replace(
        run,
        records=locations_df.join(add_duplicate_breach_detail(run.records), "check_id"),
    )


class ResumableRun:
    """A run that persists each table's records as soon as they are complete, and can be safely retried.

    Progress is derived only from persisted records, so every check is recorded exactly once per run
    date, regardless of the number of attempts. Each table's records are written as a single file,
    partitioned by run date and table, so the write is atomic and nothing is written twice.
    """

    RECORD = f"attempt INT, {CHECK_RECORD_SCHEMA}, run_date DATE, target STRING"

    def __init__(self, spark: SparkSession, path: str, options: RunOptions):
        self._options = options
        self._table = DatePartitionedTable(spark, path, self.RECORD, "run_date")

    def records(self) -> DataFrame:
        """Return the records stored for the run date, including the ``attempt`` that wrote each one."""
        return self._table.read(
            lambda partition_date: partition_date == self._options.run_date
        )

    def attempt(self, source: TableSource, checks: Iterable[Check], number: int) -> int:
        """Run the ``checks`` that have no stored record yet, table by table, and return the number stored."""
        completed_ids = {
            check_id
            for (check_id,) in collect_control_rows(self.records().select("check_id"))
        }
        stored_count = 0
        for table_name, pending in group_checks_by_table(
            source, (c for c in checks if c.check_id not in completed_ids)
        ).items():
            run = run_checks(source, pending, self._options)
            if not run.skipped_tables:
                metadata_columns = {
                    "attempt": F.lit(number),
                    "run_date": F.lit(self._options.run_date),
                    "target": F.lit(table_name),
                }
                self._table.append(
                    run.records.withColumns(metadata_columns).coalesce(1), "target"
                )
                stored_count += len(pending)
        log.info(
            "Attempt %s stored %s checks; %s were finished before",
            number,
            stored_count,
            len(completed_ids),
        )
        return stored_count


def daily_verdicts(
    source: TableSource,
    checks: Iterable[Check],
    days: Sequence[date] | None = None,
    rules: Rules = ROW_RULES,
    date_column: str = LOAD_DATE,
) -> DataFrame:
    """Return the verdict of every valid check as of each load date, optionally limited to ``days``.

    The load date is a grouping column, so each target needs one scan for its row checks and one shuffle
    per duplicate key, regardless of the number of dates. Duplicate checks count rows. Custom SQL checks
    are excluded because their results have no load date.
    """
    spark = source.spark
    load_date = to_load_date(date_column)
    verdict_dfs = [create_local_df(spark, [], DAILY_VERDICT)]
    for target in bind_targets(
        source,
        [check for check in checks if check.rule_type != CUSTOM_SQL],
        rules=rules,
    ):
        target.report_broken()
        if not target.working_checks:
            continue
        target_df = scan_load_days(target.rows, days, date_column)
        metric_dfs = []
        if target.row_checks:
            compiled = RowChecks(target.row_checks, target_df.schema, load_date, rules)
            metric_dfs.append(
                check_metrics(target_df, compiled, [load_date.alias(LOAD_DATE)])
            )
        for key_columns, key_checks in target.key_checks.items():
            thresholds = F.array(
                *(
                    F.struct(F.lit(check.check_id), F.lit(check.threshold))
                    for check in key_checks
                )
            )
            daily_counts_df = count_duplicate_rows_per_day(
                target_df, key_columns, date_column
            )
            metric_dfs.append(
                daily_counts_df.select(
                    "*", F.inline(thresholds).alias("check_id", "threshold")
                )
            )
        verdict_dfs += [
            conform_to_schema(add_threshold_verdict(metric_df), DAILY_VERDICT)
            for metric_df in metric_dfs
        ]
    return union_all(verdict_dfs)


def backfill(
    source: TableSource,
    checks: Iterable[Check],
    path: str,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Write ``daily_verdicts``, overwriting only the processed load date partitions, and return the full table."""
    table = VersionedTable(source.spark, path, DAILY_VERDICT, LOAD_DATE)
    table.replace(
        daily_verdicts(source, checks, days).repartition(LOAD_DATE), days or ()
    )
    return table.read()
