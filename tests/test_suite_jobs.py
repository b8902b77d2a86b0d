"""Compare jobs with DuckDB on the same tables, where results involve loosely specified columns or custom SQL."""

import json
from datetime import date

import duckdb
import pytest

from tablecheck.jobs import configuration, suites
from tablecheck.jobs.sql import get_job_sql, prepend_shared_ctes
from tablecheck.sources.config import ControlTables
from tests.helpers import database, normalize_and_sort, query, tuples

DAY = date(2024, 3, 1)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_checks(folder, sql):
    return query(
        folder, prepend_shared_ctes(f"-- uses: config_checks, findings, judged\n{sql}")
    )


def count_duckdb_rows(folder, sql):
    """Return the DuckDB row count for custom SQL, or ``None`` if it is not a single valid query."""
    with database(folder) as connection:
        try:
            statements = connection.extract_statements(
                sql.replace(":as_of", f"DATE '{DAY}'")
            )
            if [statement.type for statement in statements] != [
                duckdb.StatementType.SELECT
            ]:
                return None
            return len(connection.execute(statements[0]).fetchall())
        except duckdb.Error:
            return None


def active_checks(folder):
    checks = query_checks(folder, "FROM findings").to_pylist()
    for check in checks:
        if check["rule_type"] == "CUSTOM_SQL" and check["finding"] == "OK":
            check["returned"] = count_duckdb_rows(folder, check["custom_sql"])
            check["finding"] = "BAD_SQL" if check["returned"] is None else "OK"
    return checks


def test_extended_suite(spark, folder, tmp_path):
    row_counts_sql = (
        f"SELECT target, count(*) FROM target_rows WHERE load_date = '{DAY}' GROUP BY 1"
    )
    totals = dict(tuples(query_checks(folder, row_counts_sql)))
    failed_counts = {
        row[0]: row[3]
        for row in tuples(query(folder, get_job_sql("backfill_suite")))
        if row[1] == DAY
    }
    expected = []
    for check in active_checks(folder):
        total = totals.get(check["target"])
        if check["target"] is not None and total is None:
            continue
        outcome = (0, 0, 0.0, "ERROR")
        if check["finding"] == "OK":
            failed_count = check.get("returned", failed_counts.get(check["check_id"]))
            status = "FAIL" if failed_count / total > check["threshold"] else "PASS"
            outcome = (failed_count, total - failed_count, failed_count / total, status)
        expected.append(
            (
                check["check_id"],
                check["table_name"],
                check["rule_type"],
                total,
                *outcome,
            )
        )

    result_df = suites.run_extended_suite(spark, folder, out_dir=tmp_path)
    assert tuples(result_df.drop("error_message")) == normalize_and_sort(expected)
    assert result_df.filter(
        "(rule_status = 'ERROR') != (error_message IS NOT NULL)"
    ).isEmpty()
    assert ControlTables(spark, tmp_path).results.read().count() == len(expected)


def test_validate_config(spark, folder):
    findings = {check["check_id"]: check["finding"] for check in active_checks(folder)}
    config_sql = "SELECT check_id, rule_name, is_active FROM check_config LEFT JOIN rule_catalog USING (rule_id)"
    expected = [
        (
            check_id,
            rule_type,
            findings.get(check_id, "UNKNOWN_RULE" if is_active else "INACTIVE"),
        )
        for check_id, rule_type, is_active in tuples(query(folder, config_sql))
    ]
    assert tuples(configuration.validate_config(spark, folder)) == normalize_and_sort(
        expected
    )
    assert len({finding for _, _, finding in expected}) == 10


def test_appended_records_are_complete(spark, folder, tmp_path):
    expected = query_checks(
        folder,
        f"""
        SELECT c.*, count(*) AS total, coalesce(list(row_id) FILTER (violated), []) AS violating
        FROM judged JOIN checks c USING (check_id)
        WHERE target = 'stock_moves' AND load_date = '{DAY}' GROUP BY ALL
        """,
    )
    checks = {str(check["check_id"]): check for check in expected.to_pylist()}
    records = suites.append_result_records(spark, folder, out_dir=tmp_path).collect()
    assert len(records) == len(checks)
    for record in records:
        check = checks[record.query_id.rpartition("-")[2]]
        name_parts = [
            check[name] for name in ("database_name", "schema_name", "table_name")
        ]
        failed_count, sample = len(check["violating"]), json.loads(
            record.failed_sample_data
        )
        assert all(
            record[name] == check[name]
            for name in ("rule_id", "rule_type", "threshold", "severity")
        )
        assert (record.column_name, record.executed_by) == (
            check["column_names"],
            check["created_by"],
        )
        assert (record.source_location, record.source_type) == (
            ".".join(filter(None, name_parts)),
            "TABLE",
        )
        assert (record.total_record_count, record.failed_record_count) == (
            check["total"],
            failed_count,
        )
        assert record.is_threshold_breached == (
            failed_count / check["total"] > check["threshold"]
        )
        assert (record.execution_mode, record.is_active, record.error_message) == (
            "SPARK_INCREMENTAL",
            True,
            None,
        )
        assert (
            record.execution_duration_sec
            == (record.end_time - record.start_time).total_seconds()
            > 0
        )
        assert (
            len({row["ROW_ID"] for row in sample} & set(check["violating"]))
            == len(sample)
            == min(failed_count, 5)
        )
        assert all(len(row) == 17 for row in sample)

    suites.append_result_records(spark, folder, out_dir=tmp_path)
    existing_df = spark.read.parquet(f"{folder}/check_results.parquet")
    stored_df = ControlTables(spark, tmp_path).results.read()
    assert existing_df.exceptAll(stored_df).isEmpty()
    assert stored_df.count() == existing_df.count() + 2 * len(checks)
