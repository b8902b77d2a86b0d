"""Compute violation counts and samples for bound targets, isolating errors per check.

All row checks on a target share one scan. Each duplicate key and each custom query adds a Spark
job, and these run concurrently. Samples are then read from the few files known to contain violations.
Only a count and a few sample rows per check are collected to the driver. Job cancellation, executor
loss and storage failures are not attributed to a check, and abort the run with an exception.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import cached_property, partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.errors import summarize_error, is_transient_error, is_corrupt_file_error
from tablecheck.functions.columns import all_not_null, column, make_unique_name
from tablecheck.functions.json_text import row_json
from tablecheck.functions.rules import ROW_RULES, Rules
from tablecheck.model import LOAD_DATE, SAMPLE_SIZE, Check
from tablecheck.operators.duplicates import find_duplicate_groups
from tablecheck.operators.row_checks import RowChecks
from tablecheck.operators.samples import (
    sample_violations,
    locate_violations,
    source_file_id,
    sum_with_examples,
)
from tablecheck.plans.targets import Target
from tablecheck.sources.tables import scan_load_day

log = logging.getLogger(__name__)

MAX_CONCURRENT_JOBS = 4

Step = Callable[[Sequence[Check]], None]


@dataclass(frozen=True)
class RunOptions:
    """Options that control how a run reads its targets and counts duplicates.

    If ``date_column`` is ``None``, whole tables are checked. Otherwise only rows for ``run_date``
    are checked, and tables with none are skipped. ``count_duplicate_rows`` counts every row whose key
    is duplicated and contains no nulls; otherwise duplicate keys are counted, treating nulls as equal.
    """

    run_date: date = field(default_factory=date.today)
    date_column: str | None = LOAD_DATE
    count_duplicate_rows: bool = False
    rules: Rules = field(default_factory=lambda: ROW_RULES)


@dataclass
class CheckOutcome:
    """The result of one check. ``samples`` are JSON objects. ``total`` is ``None`` if the table is unreadable."""

    check: Check
    total: int | None = None
    failed: int = 0
    samples: list[str] = field(default_factory=list)
    error: str | None = None
    started: datetime = field(default_factory=datetime.now)
    ended: datetime = field(default_factory=datetime.now)


def query_id(run_id: str, check: Check) -> str:
    """Return the id of a check's audit record, also used to tag every Spark job that measures the check."""
    return f"{run_id}-{check.check_id}"


def measure_targets(
    spark: SparkSession, targets: Sequence[Target], options: RunOptions, run_id: str
) -> list[list[CheckOutcome]]:
    """Return the check outcomes for each target, or an empty list for a target skipped because it has no rows."""
    return _run_concurrently(
        spark,
        [_TargetMeasurement(spark, target, options, run_id).run for target in targets],
    )


@dataclass(frozen=True)
class _SampleLocation:
    """The filter condition for a check's sample rows and the ids of files known to contain matches."""

    condition: Column
    files: Sequence[int]


class _TargetMeasurement:
    """Runs the checks for one target. Each step updates the outcomes of its checks in place."""

    def __init__(
        self, spark: SparkSession, target: Target, options: RunOptions, run_id: str
    ):
        self.spark = spark
        self.target = target
        self.options = options
        self.run_id = run_id
        self.total: int | None = None
        self.outcomes = {check: CheckOutcome(check) for check in target.working_checks}
        self.outcomes |= {
            check: CheckOutcome(check, error=str(error))
            for check, error in target.broken.items()
        }
        self.leads: dict[Check, _SampleLocation] = {}

    @cached_property
    def rows(self) -> DataFrame:
        if self.options.date_column is None:
            return self.target.rows
        return scan_load_day(
            self.target.rows, self.options.run_date, self.options.date_column
        )

    def run(self) -> list[CheckOutcome]:
        key_steps = [
            (partial(self._count_key, key), checks)
            for key, checks in self.target.key_checks.items()
        ]
        self._count([(self._count_row_checks, self.target.row_checks), *key_steps])
        if self.total is None and self.target.rows is not None:
            self._count_rows()
        if self.total == 0 and self.options.date_column is not None:
            log.warning(
                "Skipping table %s: it has no rows for %s",
                self.target.name,
                self.options.run_date,
            )
            return []
        if self.total is not None:
            self._count(
                [(self._count_query, [check]) for check in self.target.query_checks],
                and_sample=True,
            )
        for outcome in self.outcomes.values():
            outcome.total = self.total
            if outcome.error is not None:
                log.warning(
                    "Check %s is broken: %s", outcome.check.check_id, outcome.error
                )
        return list(self.outcomes.values())

    def _count(
        self, steps: Sequence[tuple[Step, Sequence[Check]]], and_sample: bool = False
    ) -> None:
        jobs = [
            partial(self._attempt, partial(self._timed, step), checks)
            for step, checks in steps
        ]
        if and_sample:
            jobs.append(partial(self._attempt, self._take_samples, list(self.leads)))
        _run_concurrently(self.spark, jobs)

    def _count_rows(self) -> None:
        """Count rows when no row check scan produced a total. On failure, record the error for every check."""
        try:
            self.total = self.rows.count()
        except Exception as error:
            if is_transient_error(error):
                raise
            self._record_error(self.target.working_checks, error)

    def _attempt(self, step: Step, checks: Sequence[Check]) -> None:
        """Run ``step`` for ``checks`` as one batch. On failure, bisect the batch to isolate the checks that raise."""
        if not checks:
            return
        try:
            with self._tagged(checks):
                step(checks)
        except Exception as error:
            if is_transient_error(error):
                raise
            if len(checks) == 1 or is_corrupt_file_error(error):
                self._record_error(checks, error)
            else:
                self._attempt(step, checks[: len(checks) // 2])
                self._attempt(step, checks[len(checks) // 2 :])

    @contextmanager
    def _tagged(self, checks: Sequence[Check]) -> Iterator[None]:
        with ExitStack() as stack:
            for tag in (query_id(self.run_id, check) for check in checks):
                self.spark.sparkContext.addJobTag(tag)
                stack.callback(self.spark.sparkContext.removeJobTag, tag)
            yield

    def _timed(self, step: Step, checks: Sequence[Check]) -> None:
        """Run and time ``step``. Batched checks get identical timestamps, which reports use to identify the batch."""
        start_time = datetime.now()
        step(checks)
        end_time = datetime.now()
        for check in checks:
            self.outcomes[check].started, self.outcomes[check].ended = (
                start_time,
                end_time,
            )

    def _record_error(self, checks: Sequence[Check], error: Exception) -> None:
        log.debug("A step on table %s failed", self.target.name, exc_info=error)
        for check in checks:
            start_time = self.outcomes[check].started
            self.outcomes[check] = CheckOutcome(
                check, error=summarize_error(error), started=start_time
            )

    def _count_row_checks(self, checks: Sequence[Check]) -> None:
        compiled = RowChecks(
            checks, self.rows.schema, F.lit(self.options.run_date), self.options.rules
        )
        checks_by_id = {check.check_id: check for check in checks}
        counts = locate_violations(self.rows, compiled).collect()
        self.total = counts[0].total_record_count if counts else 0
        for check_id, _, failed_count, file_ids in counts:
            self.outcomes[checks_by_id[check_id]].failed = failed_count
            if failed_count:
                self.leads[checks_by_id[check_id]] = _SampleLocation(
                    compiled.conditions[check_id], file_ids
                )

    def _count_key(self, key_columns: Sequence[str], checks: Sequence[Check]) -> None:
        if self.options.count_duplicate_rows:
            failed_count, sample_location = self._rows_of_repeated_keys(key_columns)
            samples = []
            if failed_count:
                self.leads.update(dict.fromkeys(checks, sample_location))
        else:
            duplicates_df = find_duplicate_groups(
                self.rows, key_columns, make_unique_name("count", key_columns)
            )
            failed_count, samples = _count_with_samples(duplicates_df)
        for check in checks:
            self.outcomes[check].failed, self.outcomes[check].samples = (
                failed_count,
                samples,
            )

    def _rows_of_repeated_keys(
        self, key_columns: Sequence[str]
    ) -> tuple[int, _SampleLocation]:
        """Count rows with duplicate keys by summing group sizes, which avoids a self-join."""
        key_exprs = [column(name) for name in key_columns]
        file_id = source_file_id(self.rows)
        duplicates_df = (
            self.rows.filter(all_not_null(key_columns))
            .groupBy(key_exprs)
            .agg(
                F.count("*").alias("_rows"),
                F.array(F.min(file_id), F.max(file_id)).alias("_files"),
            )
            .filter("_rows > 1")
        )
        failed_count, sample_keys = sum_with_examples(
            duplicates_df, F.col("_rows"), F.struct(F.xxhash64(*key_exprs), "_files")
        )
        has_sample_key = all_not_null(key_columns) & F.xxhash64(*key_exprs).isin(
            [key_hash for key_hash, _ in sample_keys]
        )
        return failed_count, _SampleLocation(
            has_sample_key,
            [file_id for _, file_ids in sample_keys for file_id in file_ids],
        )

    def _count_query(self, checks: Sequence[Check]) -> None:
        for check in checks:
            outcome = self.outcomes[check]
            outcome.failed, outcome.samples = _count_with_samples(
                self.target.query_checks[check]
            )

    def _take_samples(self, checks: Sequence[Check]) -> None:
        file_ids = {file_id for check in checks for file_id in self.leads[check].files}
        self._sample_from(
            self.rows.filter(source_file_id(self.rows).isin(file_ids)), checks
        )
        # With only one or two duplicate keys, the recorded files may hold too few rows, so fall back to all files.
        outcomes = [self.outcomes[check] for check in checks]
        if undersampled_checks := [
            o.check for o in outcomes if len(o.samples) < min(o.failed, SAMPLE_SIZE)
        ]:
            self._sample_from(self.rows, undersampled_checks)

    def _sample_from(self, df: DataFrame, checks: Sequence[Check]) -> None:
        conditions = {check.check_id: self.leads[check].condition for check in checks}
        samples_by_id: dict[int, list[str]] = {check_id: [] for check_id in conditions}
        for row in sample_violations(df, conditions, upper_keys=True).collect():
            samples_by_id[row.check_id].append(row.row_json)
        for check in checks:
            self.outcomes[check].samples = sorted(samples_by_id[check.check_id])


def _count_with_samples(violations_df: DataFrame) -> tuple[int, list[str]]:
    unique_names: list[str] = []
    for name in violations_df.columns:
        unique_names.append(make_unique_name(name, unique_names))
    return sum_with_examples(
        violations_df.toDF(*unique_names),
        F.lit(1),
        row_json(unique_names, upper_keys=True),
    )


def _run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], object]]
) -> list:
    """Submit independent Spark jobs concurrently, so that a small job does not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
