"""CLI tests, run in-process on the shared test SparkSession."""

from datetime import date

import pytest

from tablecheck import ParquetFolder
from tablecheck.cli import main
from tablecheck.jobs import get_all_jobs
from tablecheck.sources.suite_files import write_documents
from tests import made_up
from tests.helpers import tuples


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_all_jobs())
    assert all(line.endswith(".") for line in lines)


def test_validate_appends_records_and_exits_nonzero_on_strict_failure(
    spark, small_dir, tmp_path, capsys
):
    command = [
        "validate",
        "--data",
        small_dir,
        "--suite",
        "daily",
        "--run-date",
        "2024-03-01",
    ]
    assert main([*command, "--results", str(tmp_path)]) == 0
    first_run_count = spark.read.parquet(str(tmp_path)).count()
    assert main([*command, "--results", str(tmp_path), "--strict"]) == 1
    assert spark.read.parquet(str(tmp_path)).count() == 2 * first_run_count > 0
    assert "MSDSNUM BETWEEN 750 AND 1050" in capsys.readouterr().out


def test_validate_files(spark, small_dir, tmp_path):
    paths = write_documents(
        ParquetFolder(spark, small_dir).read("suite_files"), f"{tmp_path}/suites"
    )
    file_args = [paths["storerooms.json"], "--catalog", paths["catalog.json"]]
    assert (
        main(
            [
                "validate-files",
                *file_args,
                "--data",
                small_dir,
                "--results",
                f"{tmp_path}/log",
            ]
        )
        == 0
    )
    audit_df = spark.read.parquet(f"{tmp_path}/log").select(
        "rule_type", "execution_mode"
    )
    assert tuples(audit_df) == [("DUPLICATE_CHECK", "SPARK"), ("NULL_CHECK", "SPARK")]


def test_job_with_output_requires_out_dir_and_registers_tables(
    spark, small_dir, tmp_path, database
):
    command = ["run", "volume_history", "--data", small_dir]
    with pytest.raises(SystemExit, match="needs --out-dir"):
        main(command)
    assert main([*command, "--out-dir", str(tmp_path), "--database", database]) == 0
    assert (
        spark.sql(
            f"SELECT count(DISTINCT table_name) FROM {database}.target_volumes"
        ).first()[0]
        == 4
    )


def test_validate_uses_stored_checks_and_fails_on_missing_load(
    spark, small_dir, tmp_path, database
):
    """Both synthetic tables pass their check, but one has no load on the second day."""
    first_day = date(2024, 1, 1)
    second_day = date(2024, 1, 2)
    checks = [
        (1, "item_master", "RT10", "load_date", True),
        (2, "storerooms", "RT10", "load_date", True),
    ]
    (tmp_path / "in").mkdir()
    data_dir = made_up.write_tables(
        small_dir,
        tmp_path / "in",
        item_master=("load_date", [(first_day,), (second_day,)]),
        storerooms=("load_date", [(first_day,)]),
        rule_catalog=("rule_id rule_name", [("RT10", "NULL_CHECK")]),
        check_config=("check_id table_name rule_id column_names is_active", checks),
    )
    for _ in range(2):
        main(
            [
                "run",
                "store_checks",
                "--data",
                data_dir,
                "--out-dir",
                f"{tmp_path}/out",
                "--database",
                database,
            ]
        )
    command = [
        "validate",
        "--data",
        data_dir,
        "--strict",
        "--volumes",
        f"{tmp_path}/out/volumes",
    ]
    command += [
        "--config",
        f"{database}.check_config",
        "--rules",
        f"{tmp_path}/out/rule_catalog",
    ]
    command += ["--results", f"{database}.check_results"]
    assert [
        main([*command, "--run-date", str(day)]) for day in (first_day, second_day)
    ] == [0, 1]
    assert (
        tuples(spark.table(f"{database}.check_results").select("rule_status"))
        == [("PASS",)] * 3
    )
    failed_df = (
        ParquetFolder(spark, tmp_path / "out")
        .read("volumes")
        .filter("status != 'PASS'")
    )
    assert tuples(failed_df) == [
        ("storerooms", second_day, 0, 1, 1.0, 1.0, 1.0, "NO_LOAD")
    ]
