"""Test that physical plans have the properties the jobs rely on at scale."""

import re
from datetime import date
from itertools import count, takewhile

import pytest
from pyspark.sql import functions as F

from tablecheck import Check, RunOptions, model, run_checks
from tablecheck.jobs import get_all_jobs
from tablecheck.jobs.warehouse import DELIVERY_ORDER, Warehouse
from tablecheck.operators.deliveries import detect_schema_changes
from tablecheck.operators.ordered import with_running_totals
from tablecheck.operators.routing import LatestRecordTable
from tablecheck.operators.row_checks import RowChecks, check_metrics
from tablecheck.operators.samples import locate_violations, source_file_id
from tablecheck.sources.tables import scan_load_day
from tests.helpers import executed_plan, plans_run, settings, tuples

DAY = date(2024, 3, 1)


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


def columns_read(plan: str) -> list[set[str]]:
    """Return the columns read by each file scan in the plan."""
    return [
        set(re.findall(r"(\w+):", fields))
        for fields in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def test_row_checks_share_one_column_pruned_scan(spark, small_dir):
    warehouse = Warehouse(spark, small_dir)
    checks = warehouse.row_checks("stock_moves")
    plan = executed_plan(check_metrics(warehouse.read("stock_moves"), checks))
    assert columns_read(plan) == [
        {check.column_names.lower() for check in checks.checks} | {"load_date"}
    ]


def count_table_scans(table: str, plans: list[str]) -> int:
    return len(re.findall(rf"FileScan.*/{table}\.parquet", "\n".join(plans)))


def test_run_checks_scans_once_for_counts_and_once_for_samples(spark, small_dir):
    warehouse = Warehouse(spark, small_dir)
    checks = warehouse.row_checks("stock_moves").checks
    with plans_run(spark) as plans:
        run_checks(warehouse, checks, RunOptions(DAY))
    assert count_table_scans("stock_moves", plans) == 2


def test_orphan_check_with_three_parents_scans_twice_without_shuffling_rows(
    spark, small_dir
):
    with plans_run(spark) as plans:
        get_all_jobs()["orphan_check"](spark, small_dir).collect()
    assert count_table_scans("stock_moves", plans) == 2
    assert "hashpartitioning" not in plans[-1]


def test_running_totals_shuffle_once_without_hot_key(spark):
    df = spark.range(5000).withColumn("key", F.col("id") % 100)
    with plans_run(spark) as plans:
        with_running_totals(df, ["key"], ["id"], F.col("id"), "sum").collect()
    assert len(re.findall(r"Exchange \w+partitioning\(key", "\n".join(plans))) == 1


def test_merge_scans_validates_and_shuffles_full_rows_once(spark, small_dir, tmp_path):
    warehouse = Warehouse(spark, small_dir)
    moves_df = warehouse.read("stock_moves")
    checks = warehouse.row_checks("stock_moves", "HIGH")
    table = LatestRecordTable(
        spark, str(tmp_path), moves_df.schema, "move_id", DELIVERY_ORDER
    )
    table.merge("first", moves_df.where(F.col("load_date") < DAY), checks)
    with plans_run(spark) as plans:
        table.merge("second", moves_df.where(F.col("load_date") >= DAY), checks)
    assert count_table_scans("stock_moves", plans) == 1
    assert plans[-1].count("Exchange") == 1


def capture_second_merge_plans(spark, table_dir, key_expr: str) -> list[str]:
    """Return the plans for merging 20,000 rows into 1,000 with lower IDs, deriving keys with ``key_expr``."""
    first_df = spark.range(1000).selectExpr("id AS key", "id")
    second_df = spark.range(1000, 21_000).selectExpr(key_expr, "id")
    table = LatestRecordTable(spark, str(table_dir), first_df.schema, "key", ["id"])
    no_checks = RowChecks([], first_df.schema, F.lit(DAY))
    table.merge("first", first_df, no_checks)
    with plans_run(spark) as plans:
        table.merge("second", second_df, no_checks)
    return plans


def test_merge_scans_new_keys_once_in_addition_to_two_writes(spark, tmp_path):
    plans = "\n".join(capture_second_merge_plans(spark, tmp_path, "id AS key"))
    assert len(re.findall(r"FileScan.*/stage-", plans)) == 3
    assert not re.search(r"Exchange hashpartitioning\([^)]*\bkey#", plans)
    assert "EqualTo(key,20999)" in plans


def test_merge_reduces_hot_key_before_shuffle(spark, tmp_path):
    plans = capture_second_merge_plans(spark, tmp_path, "if(id % 3 = 0, 7, id) AS key")
    assert re.search(r"WindowGroupLimit \[key#\d+L\].*Partial", plans[-1])


def shuffled_types(df) -> list[set[str]]:
    """Return the column types of each shuffle in the physical plan of ``df``."""
    plan = df._jdf.queryExecution().executedPlan().initialPlan()
    nodes = takewhile(lambda node: node is not None, map(plan.apply, count()))
    shuffles = [node for node in nodes if node.nodeName() == "Exchange"]
    return [
        {field.dataType().typeName() for field in shuffle.schema().fields()}
        for shuffle in shuffles
    ]


def test_schema_changes_shuffle_no_nested_columns(spark, small_dir):
    shuffles = shuffled_types(
        detect_schema_changes(Warehouse(spark, small_dir).read("load_schemas"))
    )
    assert set.union(*shuffles) == {"string", "date", "long"}


def make_deliveries(spark, table_name_expr: str):
    """Generate 40,000 deliveries over ten days, with a single column whose type changes on day six."""
    return spark.range(40_000, numPartitions=4).selectExpr(
        "id AS schema_id",
        f"{table_name_expr} AS table_name",
        "DATE '2024-01-01' + int(id div 4000) AS load_date",
        "array(struct('amount' AS column_name, if(id < 20000, 'int', 'bigint') AS data_type)) AS delivered_columns",
    )


def test_schema_changes_shuffle_once_without_hot_key(spark):
    changes_df = detect_schema_changes(make_deliveries(spark, "string(id % 100)"))
    assert len(shuffled_types(changes_df)) == 1
    assert changes_df.count() == 100


def test_schema_changes_reduce_hot_key_before_shuffle(spark):
    changes_df = detect_schema_changes(
        make_deliveries(
            spark, "elt(int(id % 5) + 1, 'hot', 'HOT', NULL, id % 100, id % 100)"
        )
    )
    assert re.search(r"WindowGroupLimit .*Partial", executed_plan(changes_df))
    assert changes_df.count() == 1 + 40
    assert tuples(changes_df.where("table_name = 'hot'").drop("previous")) == [
        (
            "hot",
            date(2024, 1, 6),
            "amount",
            date(2024, 1, 5),
            "RETYPED",
            "int",
            "bigint",
        )
    ]


def test_scan_load_day_uses_partition_pruning_or_predicate_pushdown(
    spark, small_dir, tmp_path
):
    warehouse = Warehouse(spark, small_dir)
    assert "EqualTo(load_date,2024-03-01)" in executed_plan(
        scan_load_day(warehouse.read("stock_moves"), DAY)
    )
    assert "GreaterThanOrEqual(ts," in executed_plan(
        scan_load_day(warehouse.read("events"), DAY, "ts")
    )
    warehouse.read("storerooms").write.partitionBy("load_date").parquet(
        f"{tmp_path}/rooms"
    )
    plan = executed_plan(
        scan_load_day(spark.read.parquet(f"{tmp_path}/rooms"), DAY, days_back=1)
    )
    assert re.search(r"PartitionFilters: \[[^\]]*= 2024-02-29", plan)


def test_sampling_reads_only_files_with_violations(spark, tmp_path):
    spark.range(600, numPartitions=6).write.parquet(f"{tmp_path}/ids")
    df = spark.read.parquet(f"{tmp_path}/ids")
    check = Check(1, model.RANGE_CHECK, column_names="id", max_value=589)
    ((_, total_count, failed_count, file_ids),) = tuples(
        locate_violations(df, RowChecks([check], df.schema, F.lit(DAY)))
    )
    assert total_count == 600
    # Corrupt all files but the last, so the read fails if it opens any of them.
    for path in sorted(tmp_path.glob("ids/part-*"))[:-1]:
        path.write_bytes(b"?" * path.stat().st_size)
    assert (
        failed_count
        == df.where(source_file_id(df).isin(file_ids) & (F.abs("id") > 589)).count()
        == 10
    )


@pytest.mark.parametrize(
    "name",
    [
        "sequence_gap_check",
        "late_rows_recheck",
        "redundant_checks",
        "duplicate_conflicts",
        "approx_duplicate_rate",
        "approx_range_bounds",
        "approx_hot_keys",
        "daily_scorecard",
        "threshold_what_if",
        "top_offending_values",
        "volume_weekday_anomaly",
    ],
)
def test_job_scans_table_once_and_stays_in_jvm(spark, small_dir, name):
    plan = executed_plan(get_all_jobs()[name](spark, small_dir))
    assert len(columns_read(plan)) == 1
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name", ["run_report", "daily_scorecard", "error_digest", "passed_despite_drop"]
)
def test_audit_log_reports_prune_sample_column(spark, small_dir, name):
    assert "failed_sample_data" not in executed_plan(
        get_all_jobs()[name](spark, small_dir)
    )
