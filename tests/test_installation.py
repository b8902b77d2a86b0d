"""Tests for installing the control tables in the catalog and running validation by table name."""

from datetime import date

from tablecheck import ParquetFolder, run_installed_suite
from tablecheck.jobs.configuration import seed_catalog_and_validate
from tablecheck.jobs.sql import get_job_sql
from tests.helpers import create_df, normalize_and_sort, query, tuples


def expected_records(data_dir: str, run_date: date) -> list[tuple]:
    results_sql = get_job_sql("run_daily_suite").replace("2024-03-01", str(run_date))
    columns = """c.table_name, rule_id, rule_type, column_names, severity, coalesce(threshold, 0),
        total_record_count, failed_record_count, rule_status"""
    return tuples(
        query(
            data_dir,
            f"SELECT {columns} FROM ({results_sql}) JOIN check_config c USING (check_id)",
        )
    )


def test_runs_append_to_audit_log_and_reinstall_resets_it(
    spark, small_dir, tmp_path, database
):
    days = [date(2024, 2, 29), date(2024, 3, 1)]
    install_options = {"database": database, "out_dir": tmp_path}
    audit_df = seed_catalog_and_validate(spark, small_dir, **install_options)
    assert tuples(audit_df.drop("query_id")) == normalize_and_sort(
        row for day in days for row in expected_records(small_dir, day)
    )
    assert audit_df.select("query_id").dropna().distinct().count() == audit_df.count()

    table_names = [
        f"{database}.{name}"
        for name in ("check_config", "rule_catalog", "check_results")
    ]
    config, catalog, _ = (
        tuples(spark.sql(f"SELECT * FROM {name}")) for name in table_names
    )
    assert sorted(row[0] for row in config) == list(
        range(1, query(small_dir, "FROM check_config").num_rows + 1)
    )
    seed_catalog_and_validate(spark, small_dir, days=[], **install_options)
    assert [tuples(spark.table(name)) for name in table_names] == [config, catalog, []]
    run_installed_suite(spark, *table_names, date(2030, 1, 1))
    assert tuples(
        spark.table(table_names[2])
        .select("total_record_count", "rule_status")
        .distinct()
    ) == [(None, "ERROR")]


def test_registers_partitioned_parquet_table(spark, tmp_path, database):
    rows = [(1, date(2024, 1, 1)), (2, date(2024, 1, 2)), (3, None)]
    create_df(spark, "id INT, load_date DATE", rows).write.partitionBy(
        "load_date"
    ).parquet(f"{tmp_path}/loads")
    ParquetFolder(spark, tmp_path).register("loads", database)
    assert tuples(spark.table(f"{database}.loads")) == rows
