"""End-to-end suite tests: presets, invalid checks, samples, audit records and restarts. All data is synthetic."""

import json
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from tablecheck import (
    ROW_RULES,
    CatalogTables,
    Check,
    NamedFrames,
    ParquetFolder,
    RowRule,
    RunOptions,
    append_results,
    model,
    run_checks,
    run_daily_suite,
    run_extended_suite,
    schemas,
)
from tablecheck.errors import SPARK_ERRORS
from tablecheck.plans import suites
from tablecheck.plans.targets import validate_config
from tablecheck.sources.frames import to_struct_type
from tests.helpers import create_df, plans_run, tuples

DAY = date(2024, 1, 15)
DAY_BEFORE = date(2024, 1, 14)

ITEMS = [
    (1, "A100", 800, DAY),
    (2, "A100", 1000, DAY),
    (3, "A100", 799, DAY),
    (4, "B20", 1001, DAY),
    (5, None, None, DAY),
    (6, None, None, DAY),
    (7, "xC300", 900, DAY),
    (8, "D400\n", 900, DAY),
    (9, "É500", 900, DAY),
    (10, "F60 ", 900, DAY),
    (11, "B20", 900, DAY_BEFORE),
    (12, "G700", None, DAY_BEFORE),
    (13, "H800", 900, None),
]

CHECKS = [
    Check(1, model.DUPLICATE_CHECK, "Items", "ITEMNUM"),
    Check(2, model.NULL_CHECK, "ITEMS", "sheet", threshold=0.2),
    Check(3, model.RANGE_CHECK, "items", "sheet", 800, 1000),
    Check(4, model.MIN_LENGTH_CHECK, "items", "itemnum", 4),
]

COUNT_COLUMNS = ["check_id", "total_record_count", "failed_record_count", "rule_status"]


@pytest.fixture
def items(spark):
    return create_df(
        spark, "id BIGINT, itemnum STRING, sheet BIGINT, load_date DATE", ITEMS
    )


@pytest.fixture
def source(spark, items):
    return NamedFrames(
        spark, {"items": items, "spares": items, "nothing": items.limit(0)}
    )


def counts(run):
    return sorted(tuples(run.records.select(COUNT_COLUMNS)))


def samples(run):
    return {
        check_id: json.loads(raw)
        for check_id, raw in tuples(
            run.records.select("check_id", "failed_sample_data")
        )
    }


@pytest.mark.parametrize(
    ("options", "total", "expected"),
    [
        (RunOptions(DAY), 10, [(2, "FAIL"), (2, "PASS"), (2, "FAIL"), (1, "FAIL")]),
        (
            RunOptions(DAY, count_duplicate_rows=True),
            10,
            [(3, "FAIL"), (2, "PASS"), (2, "FAIL"), (1, "FAIL")],
        ),
        (
            RunOptions(date_column=None),
            13,
            [(3, "FAIL"), (3, "FAIL"), (2, "FAIL"), (2, "FAIL")],
        ),
    ],
)
def test_counts_and_statuses_for_each_run_mode(source, options, total, expected):
    actual = counts(run_checks(source, CHECKS, options))
    assert actual == [
        (check_id, total, *outcome)
        for check_id, outcome in enumerate(expected, start=1)
    ]


def test_empty_table_is_skipped_in_daily_run_and_passes_in_full_run(source, caplog):
    checks = [replace(check, table_name="nothing") for check in CHECKS]
    daily_run = run_checks(source, checks, RunOptions(DAY))
    assert (counts(daily_run), daily_run.skipped_tables) == ([], ["nothing"])
    assert "Skipping table nothing" in caplog.text
    full_run = run_checks(source, checks, RunOptions(date_column=None))
    assert counts(full_run) == [(check_id, 0, 0, "PASS") for check_id in (1, 2, 3, 4)]


BROKEN_CHECKS = {
    "UNSUPPORTED_TYPE": Check(11, "CHECKSUM_CHECK", "items", "absent"),
    "MISSING_TABLE": Check(12, model.RANGE_CHECK, "retired", None),
    "MISSING_COLUMN": Check(13, model.DUPLICATE_CHECK, "items", "itemnum, absent"),
    "MISSING_PARAMETER": Check(14, model.RANGE_CHECK, "items", "load_date"),
    "WRONG_COLUMN_TYPE": Check(15, model.NOT_FUTURE_DATE_CHECK, "items", "sheet"),
    "BAD_PATTERN": Check(16, model.REGEX_CHECK, "items", "itemnum", pattern="a)(b"),
    "BAD_SQL": Check(
        17, model.CUSTOM_SQL, "items", custom_sql="SELECT absent FROM items"
    ),
}


def test_validate_config_reports_first_finding_per_check(source):
    other_checks = {
        "INACTIVE": Check(18, None, is_active=None),
        "UNKNOWN_RULE": Check(19, None),
        "OK": CHECKS[0],
    }
    checks_by_finding = BROKEN_CHECKS | other_checks
    findings_df = validate_config(source, checks_by_finding.values()).select(
        "finding", "check_id"
    )
    assert dict(tuples(findings_df)) == {
        finding: check.check_id for finding, check in checks_by_finding.items()
    }


def test_broken_checks_report_errors_without_affecting_other_checks(source):
    rules = {
        **ROW_RULES,
        "FAILS_ON_A_ROW": RowRule(
            lambda column, _: column.text.cast("int") > 0, "{column}"
        ),
        "FAILS_TO_BUILD": RowRule(lambda column, _: column.absent, "{column}"),
    }
    runtime_error_checks = [
        Check(21, "FAILS_ON_A_ROW", "items", "itemnum"),
        Check(22, "FAILS_TO_BUILD", "items", "itemnum"),
        Check(
            23, model.CUSTOM_SQL, "items", custom_sql="SELECT 1 / (id - id) FROM items"
        ),
        Check(
            24,
            model.CUSTOM_SQL,
            "items",
            custom_sql="SELECT (SELECT id FROM items) FROM items",
        ),
        Check(
            25,
            model.CUSTOM_SQL,
            "items",
            custom_sql="SELECT raise_error('made up') FROM items",
        ),
    ]
    broken_checks = [*BROKEN_CHECKS.values(), *runtime_error_checks]
    run = run_checks(source, CHECKS + broken_checks, RunOptions(DAY, rules=rules))

    assert counts(run)[:4] == counts(run_checks(source, CHECKS, RunOptions(DAY)))
    assert counts(run)[4:] == [
        (c.check_id, None if c.check_id == 12 else 10, 0, "ERROR")
        for c in broken_checks
    ]
    for record in run.records.filter("check_id > 4").collect():
        assert (record.passed_record_count, record.failure_percentage) == (0, 0.0)
        assert (record.is_threshold_breached, record.failed_sample_data) == (
            False,
            "[]",
        )
        assert isinstance(json.loads(record.error_message), str)


def test_unreadable_tables_report_errors(spark, items, tmp_path):
    items.write.parquet(str(tmp_path / "items"))
    items.drop("load_date").write.parquet(str(tmp_path / "undated"))
    (tmp_path / "garbled.parquet").write_text(
        "made up for the test: this is no Parquet file"
    )
    checks = [
        Check(n, model.NULL_CHECK, name, "id")
        for n, name in enumerate(["items", "undated", "garbled"])
    ]
    run = run_checks(ParquetFolder(spark, tmp_path), checks, RunOptions(DAY))
    assert counts(run) == [
        (0, 10, 0, "PASS"),
        (1, None, 0, "ERROR"),
        (2, None, 0, "ERROR"),
    ]
    messages = dict(tuples(run.records.select("check_id", "error_message")))
    assert "load_date" in messages[1]
    assert "garbled.parquet" in messages[2]


def test_check_ids_must_be_unique(source):
    with pytest.raises(ValueError, match="check_id"):
        run_checks(source, [CHECKS[0], CHECKS[0]], RunOptions(DAY))


def test_samples_contain_full_rows_or_duplicate_keys(source):
    sql_check = Check(
        5, model.CUSTOM_SQL, "items", custom_sql="SELECT id, id FROM items"
    )
    key_mode_samples = samples(
        run_checks(source, [*CHECKS, sql_check], RunOptions(DAY))
    )
    assert key_mode_samples[1] == [
        {"ITEMNUM": "A100", "COUNT": 3},
        {"ITEMNUM": None, "COUNT": 2},
    ]
    assert key_mode_samples[2] == [
        {"ID": n, "ITEMNUM": None, "SHEET": None, "LOAD_DATE": "2024-01-15"}
        for n in (5, 6)
    ]
    assert [list(row) for row in key_mode_samples[5]] == [["ID", "ID_"]] * 5
    row_mode_samples = samples(
        run_checks(source, CHECKS, RunOptions(DAY, count_duplicate_rows=True))
    )
    assert [row["ID"] for row in row_mode_samples[1]] == [1, 2, 3]


def test_samples_reach_limit_when_violations_span_files(spark, tmp_path):
    is_first_in_file = F.col("id") % 50 == 0
    spark.range(400, numPartitions=8).select(
        "id",
        F.when(~is_first_in_file, F.col("id")).alias("sparse"),
        F.when(is_first_in_file, 0).otherwise(F.col("id")).alias("key"),
    ).write.parquet(str(tmp_path / "spread"))
    checks = [
        Check(1, model.NULL_CHECK, "spread", "sparse"),
        Check(2, model.DUPLICATE_CHECK, "spread", "key"),
        Check(3, model.RANGE_CHECK, "spread", "id", 2, 398),
        Check(4, model.NULL_CHECK, "spread", "id"),
    ]
    options = RunOptions(date_column=None, count_duplicate_rows=True)
    run = run_checks(ParquetFolder(spark, tmp_path), checks, options)
    sampled_ids = {
        check_id: {row["ID"] for row in rows} for check_id, rows in samples(run).items()
    }
    assert [failed_count for _, _, failed_count, _ in counts(run)] == [8, 8, 3, 0]
    assert len(sampled_ids[1]) == len(sampled_ids[2]) == 5
    assert sampled_ids[1] | sampled_ids[2] <= set(range(0, 400, 50))
    assert (sampled_ids[3], sampled_ids[4]) == ({0, 1, 399}, set())


@pytest.mark.parametrize(
    "derive",
    [
        lambda df: df.select("load_date", "sheet", "itemnum"),
        lambda df: df.distinct(),
        lambda df: df.groupBy(df.columns).count(),
        lambda df: df.filter("id < 5").union(df.filter("id >= 5")),
        lambda df: df.filter("id < 5").select("id").join(df, "id", "right"),
        lambda df: df.toDF(*map(str.upper, df.columns)).repartition(3),
        lambda df: df.selectExpr(
            "*", "map('k', id) AS file", "parse_json('[1]') AS _metadata"
        ),
    ],
    ids=[
        "projected",
        "distinct",
        "aggregated",
        "united",
        "joined",
        "renamed",
        "nested",
    ],
)
def test_supports_derived_file_backed_dataframes_as_targets(
    spark, source, items, tmp_path, derive
):
    items.write.parquet(f"{tmp_path}/items")
    derived_source = NamedFrames(
        spark, {"items": derive(spark.read.parquet(f"{tmp_path}/items"))}
    )
    options = RunOptions(DAY, count_duplicate_rows=True)
    run = run_checks(derived_source, CHECKS, options)
    assert counts(run) == counts(run_checks(source, CHECKS, options))
    assert [len(rows) for rows in samples(run).values()] == [3, 2, 2, 1]


def test_runs_on_catalog_tables_without_configured_check_ids(spark, items, caplog):
    spark.sql("CREATE DATABASE stores")
    items.write.partitionBy("load_date").saveAsTable("stores.items")
    config_df = create_df(
        spark,
        "DATABASE_NAME STRING, SCHEMA_NAME STRING, TABLE_NAME STRING, RULE_ID STRING, COLUMN_NAMES STRING,"
        "THRESHOLD DOUBLE, IS_ACTIVE BOOLEAN",
        [
            ("DW", "STORES", "ITEMS", "R1", "SHEET", None, True),
            ("DW", "STORES", "ITEMS", "R2", "SHEET", None, True),
            ("DW", "STORES", "ITEMS", "R9", "SHEET", None, True),
            ("DW", "STORES", "ITEMS", "R1", "ID", None, None),
            ("DW", "UNKNOWN", "ITEMS", "R1", "ID", None, True),
        ],
    )
    catalog_df = create_df(
        spark,
        "RULE_ID STRING, RULE_NAME STRING",
        [("R1", "NULL_CHECK"), ("R2", "POSITIVE_CHECK")],
    )
    daily_run = run_daily_suite(CatalogTables(spark), config_df, catalog_df, DAY)
    extended_run = run_extended_suite(CatalogTables(spark), config_df, catalog_df, DAY)
    assert counts(daily_run) == [(1, 10, 2, "FAIL"), (4, None, 0, "ERROR")]
    assert counts(extended_run) == [
        (1, 10, 2, "FAIL"),
        (2, 10, 0, "PASS"),
        (4, None, 0, "ERROR"),
    ]
    assert len(samples(daily_run)[1]) == 2
    assert "rule id R9 is not in the catalog" in caplog.text

    for run in (daily_run, extended_run):
        append_results(run.records, "stores.results")
    stored_df = spark.table("stores.results")
    assert stored_df.dtypes == create_df(spark, schemas.AUDIT_RECORD, []).dtypes
    assert stored_df.select("query_id").distinct().count() == stored_df.count() == 5
    assert len(to_struct_type(schemas.AUDIT_RECORD)) == 29


def test_resumed_run_skips_checks_stored_before_crash(
    spark, source, tmp_path, monkeypatch
):
    checks = CHECKS + [
        replace(check, check_id=check.check_id + 4, table_name="spares")
        for check in CHECKS
    ]
    check_ids_per_call = []

    def fail_on_second_call(source, pending_checks, options):
        check_ids_per_call.append([check.check_id for check in pending_checks])
        if len(check_ids_per_call) == 2:
            raise ConnectionError
        return run_checks(source, pending_checks, options)

    def run_attempt(attempt_number, day=DAY):
        return suites.ResumableRun(spark, str(tmp_path), RunOptions(day)).attempt(
            source, checks, attempt_number
        )

    monkeypatch.setattr(suites, "run_checks", fail_on_second_call)
    with pytest.raises(ConnectionError):
        run_attempt(1)
    assert (run_attempt(2), run_attempt(3)) == (4, 0)
    assert check_ids_per_call == [[1, 2, 3, 4], [5, 6, 7, 8], [5, 6, 7, 8]]
    assert run_attempt(1, DAY_BEFORE) == 8

    stored_df = suites.ResumableRun(spark, str(tmp_path), RunOptions(DAY)).records()
    assert tuples(stored_df.select(COUNT_COLUMNS)) == counts(
        run_checks(source, checks, RunOptions(DAY))
    )
    assert tuples(stored_df.select("check_id", "attempt")) == [
        (n, 1 if n <= 4 else 2) for n in range(1, 9)
    ]


def test_cancelled_job_records_no_check_errors_and_retry_completes(
    spark, source, items, tmp_path
):
    checks = CHECKS + [
        replace(check, check_id=check.check_id + 4, table_name="spares")
        for check in CHECKS[1:]
    ]
    run = suites.ResumableRun(spark, str(tmp_path), RunOptions(DAY))
    sc = spark.sparkContext
    huge_df = spark.range(10**15, numPartitions=1).selectExpr(
        "id", "string(id) AS itemnum", "id AS sheet"
    )
    slow_source = NamedFrames(
        spark, {"items": items, "spares": huge_df.withColumn("load_date", F.lit(DAY))}
    )
    with ThreadPoolExecutor(1) as pool:
        first_attempt = pool.submit(run.attempt, slow_source, checks, 1)
        while wait([first_attempt], timeout=0.5).not_done:
            if (tmp_path / "_SUCCESS").exists():
                sc.cancelAllJobs()
    assert "cancelled" in str(first_attempt.exception())
    (first_result_file,) = tmp_path.rglob("*.parquet")

    assert run.attempt(source, checks, 2) == 3
    assert tuples(run.records().select(COUNT_COLUMNS)) == counts(
        run_checks(source, checks, RunOptions(DAY))
    )
    assert [
        path.parent.name
        for path in set(tmp_path.rglob("*.parquet")) - {first_result_file}
    ] == ["target=spares"]


def test_storage_failure_aborts_run_and_corrupt_file_is_not_retried(spark, tmp_path):
    spark.range(10, numPartitions=1).write.parquet(f"{tmp_path}/ids")
    source = NamedFrames(spark, {"ids": spark.read.parquet(f"{tmp_path}/ids")})
    checks = [
        Check(check_id, model.POSITIVE_CHECK, "ids", "id") for check_id in range(8)
    ]
    # Simulate corruption: the read fails first on the checksum, then as invalid Parquet once the .crc is removed.
    (parquet_file,) = tmp_path.glob("ids/*.parquet")
    parquet_file.write_bytes(b"?" * parquet_file.stat().st_size)
    with pytest.raises(SPARK_ERRORS, match="FAILED_READ_FILE"):
        run_checks(source, checks, RunOptions(date_column=None))
    parquet_file.with_name(f".{parquet_file.name}.crc").unlink(missing_ok=True)
    with plans_run(spark) as plans:
        run = run_checks(source, checks, RunOptions(date_column=None))
    assert len(plans) <= 2
    assert counts(run) == [(check_id, None, 0, "ERROR") for check_id in range(8)]


def test_spark_jobs_are_tagged_with_check_query_id(spark, source):
    query_ids = dict(
        tuples(
            run_checks(source, CHECKS, RunOptions(DAY)).records.select(
                "check_id", "query_id"
            )
        )
    )
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext._jsc.sc().statusTracker()
    job_ids = {
        check_id: set(tracker.getJobIdsForTag(query_id))
        for check_id, query_id in query_ids.items()
    }
    assert job_ids[1] and job_ids[2] and job_ids[1].isdisjoint(job_ids[2])
    assert job_ids[2] == job_ids[3] == job_ids[4]


def test_backfill_rerun_overwrites_only_requested_dates(spark, source, items, tmp_path):
    def backfill_and_get_totals(source, days=None):
        stored_df = suites.backfill(source, CHECKS, str(tmp_path), days)
        return tuples(stored_df.groupBy("load_date", "total_record_count").count())

    assert backfill_and_get_totals(source) == [(DAY_BEFORE, 2, 4), (DAY, 10, 4)]
    assert backfill_and_get_totals(
        NamedFrames(spark, {"items": items.union(items)}), [DAY]
    ) == [(DAY_BEFORE, 2, 4), (DAY, 20, 4)]
    assert backfill_and_get_totals(
        NamedFrames(spark, {"items": items.limit(0)}), [DAY_BEFORE]
    ) == [(DAY, 20, 4)]
