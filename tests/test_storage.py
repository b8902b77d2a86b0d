"""Test table storage: atomic replacement and the behavior of write jobs when rerun."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tablecheck import Check, ParquetFolder, append_results, model, schemas
from tablecheck.errors import SPARK_ERRORS
from tablecheck.jobs import get_all_jobs, audit_log, configuration, routing, volume
from tablecheck.jobs.sql import get_job_sql
from tablecheck.jobs.warehouse import DELIVERY_ORDER, Warehouse
from tablecheck.operators.quarantine import Quarantine
from tablecheck.operators.routing import LatestRecordTable, PublishGate
from tablecheck.operators.row_checks import RowChecks
from tablecheck.sources.config import ControlTables
from tablecheck.sources.scratch import new_scratch_path, get_shared_folder
from tablecheck.sources.versioned import VersionedTable
from tests.helpers import assert_same_table, create_df, query, tuples

SCHEMA = "amount INT, part STRING"


def test_interrupted_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    assert not table.exists()
    table.replace(create_df(spark, SCHEMA, [(1, "old")]))
    with pytest.raises(SPARK_ERRORS):
        table.replace(
            spark.range(8, numPartitions=4).selectExpr(
                "7 div (7 - id) AS amount", "'new' AS part"
            )
        )
    # Simulate a run that wrote all its data files but crashed before committing them.
    create_df(spark, SCHEMA, [(2, "unmarked")]).write.parquet(
        str(tmp_path / "table_version=9")
    )
    assert tuples(table.read()) == [(1, "old")]
    table.replace(table.read().withColumn("amount", F.col("amount") + 1))
    table.append(create_df(spark, SCHEMA, [(3, "added")]))
    assert tuples(table.read()) == [(2, "old"), (3, "added")]


def test_only_affected_partitions_are_replaced(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, "part")
    table.replace(
        create_df(
            spark,
            SCHEMA,
            [(1, "kept"), (2, "a/b: 50%"), (3, None), (4, "007"), (5, "süd")],
        )
    )
    table.upsert(
        create_df(spark, SCHEMA, [(10, None), (10, "007"), (10, "new")]),
        lambda existing_df, new_df: existing_df.union(new_df)
        .groupBy("part")
        .agg(F.sum("amount").alias("amount")),
    )
    table.replace(
        create_df(spark, SCHEMA, [(6, "süd"), (7, "a+b (c)")]),
        ["a/b: 50%", "süd", "a+b (c)"],
    )
    expected = [
        (1, "kept"),
        (6, "süd"),
        (7, "a+b (c)"),
        (10, "new"),
        (13, None),
        (14, "007"),
    ]
    assert sorted(tuples(table.read())) == expected
    assert [path.parent.name for path in tmp_path.glob("*/part=kept")] == [
        "table_version=1"
    ]


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_folder_and_catalog_reads_return_only_current_rows(spark, tmp_path, database):
    table = VersionedTable(spark, f"{tmp_path}/url's 100%/parts", SCHEMA, "part")
    table.replace(
        create_df(
            spark,
            SCHEMA,
            [(1, "kept"), (2, "a/b: 'c' 50%"), (3, None), (4, "007"), (5, "gone")],
        )
    )
    table.register(f"{database}.parts")
    assert spark.table(f"{database}.parts").count() == 5
    table.replace(
        create_df(spark, SCHEMA, [(6, "a/b: 'c' 50%"), (7, None), (8, "new")]), ["gone"]
    )
    expected = [(1, "kept"), (4, "007"), (6, "a/b: 'c' 50%"), (7, None), (8, "new")]
    assert (
        tuples(ParquetFolder(spark, f"{tmp_path}/url's 100%").read("parts")) == expected
    )
    assert tuples(spark.sql(f"SELECT amount, part FROM {database}.parts")) == expected


def test_rejects_reading_uncommitted_table_and_replacing_unowned_table(
    spark, tmp_path, database
):
    table = VersionedTable(spark, f"{tmp_path}/parts", SCHEMA)
    with pytest.raises(SPARK_ERRORS):
        table.replace(spark.range(1).selectExpr("1 div id AS amount", "'new' AS part"))
    with pytest.raises(FileNotFoundError, match="not finished"):
        ParquetFolder(spark, tmp_path).read("parts")
    spark.range(3).write.saveAsTable(f"{database}.theirs")
    with pytest.raises(ValueError, match="not registered by"):
        table.register(f"{database}.theirs")
    assert spark.table(f"{database}.theirs").count() == 3


@pytest.mark.parametrize(
    "name",
    [
        "store_checks",
        "backfill_suite",
        "volume_history",
        "run_volume_monitor",
        "quarantine_split",
        "repair_quarantine",
        "publish_gate",
        "merge_valid_moves",
        "latest_check_status",
        "compact_results",
        "approx_key_volume",
    ],
)
def test_job_is_idempotent(spark, awkward_dir, tmp_path, database, name):
    def collect_comparable_rows(df):
        return tuples(
            df.select(
                sorted(column for column, dtype in df.dtypes if dtype != "binary")
            )
        )

    def run_job():
        report = tuples(get_all_jobs()[name](spark, awkward_dir, out_dir=tmp_path))
        folder = ParquetFolder(spark, tmp_path)
        return report, {
            table: collect_comparable_rows(folder.read(table))
            for table in folder.stored_tables()
        }

    report, tables = run_job()
    assert report and any(tables.values())
    for table in tables:
        ParquetFolder(spark, tmp_path).register(table, database)
    assert run_job() == (report, tables)
    assert {
        table: collect_comparable_rows(spark.table(f"{database}.{table}"))
        for table in tables
    } == tables


def test_resuming_completed_run_writes_no_new_records(spark, awkward_dir, tmp_path):
    first, second = (
        tuples(get_all_jobs()["resume_suite_run"](spark, awkward_dir, out_dir=tmp_path))
        for _ in range(2)
    )
    assert first == second != []
    assert ParquetFolder(spark, tmp_path).read("run_records").count() == len(first)


@pytest.mark.parametrize("step", [1, -1])
def test_volume_jobs_share_output_dir_in_either_order(spark, small_dir, tmp_path, step):
    for name in ["volume_history", "merge_volume_history"][::step]:
        assert_same_table(
            get_all_jobs()[name](spark, small_dir, out_dir=tmp_path),
            query(small_dir, get_job_sql(name)),
        )


def test_control_tables_preserve_decimal_bounds(spark, small_dir, tmp_path, database):
    warehouse = Warehouse(spark, small_dir)
    config_df = warehouse.read("check_config")
    catalog_df = warehouse.read("rule_catalog")
    for checks_df in (config_df, config_df.withColumn("min_value", F.lit(0.05))):
        ControlTables(spark, tmp_path).set_up(checks_df, catalog_df, database)
    for stored_df in (
        ControlTables(spark, tmp_path).config.read(),
        spark.table(f"{database}.check_config"),
    ):
        assert tuples(stored_df.groupBy("min_value").count()) == [
            (0.05, config_df.count())
        ]
    append_results(
        warehouse.read("check_results").limit(2), f"{tmp_path}/check_results"
    )
    append_results(
        warehouse.read("check_results").limit(3), f"{database}.check_results"
    )
    assert ControlTables(spark, tmp_path).results.read().count() == 5
    assert spark.table(f"{database}.check_results").count() == 5


def test_rerunning_setup_truncates_audit_log(spark, small_dir, tmp_path):
    results_table = ControlTables(spark, tmp_path).results
    results_table.append(Warehouse(spark, small_dir).read("check_results"))
    configuration.store_checks(spark, small_dir, out_dir=tmp_path)
    stored_df = spark.read.parquet(*results_table.current_folders())
    assert (stored_df.count(), len(stored_df.columns)) == (0, 29)


def test_merge_json_checks_assigns_ids_and_settings_once(spark, small_dir, tmp_path):
    config_table = VersionedTable(
        spark, f"{tmp_path}/merged_check_config", schemas.MERGED_CHECK_CONFIG
    )
    max_id = (
        Warehouse(spark, small_dir)
        .read("check_config")
        .agg(F.max("check_id"))
        .first()[0]
    )

    def merge_and_count_inserts() -> int:
        merged_df = configuration.merge_json_checks(spark, small_dir, out_dir=tmp_path)
        return merged_df.filter("change_type = 'INSERTED'").count()

    inserted_count = merge_and_count_inserts()
    rows_after_first_merge = tuples(config_table.read())
    inserted_rows = config_table.read().filter(F.col("check_id") > max_id).collect()
    assert sorted(row.check_id for row in inserted_rows) == list(
        range(max_id + 1, max_id + inserted_count + 1)
    )
    assert all(
        row.created_by is not None and row.is_active is not None
        for row in inserted_rows
    )
    assert {
        row.severity for row in inserted_rows if row.table_name == "STOCK_MOVES"
    } == {"HIGH"}
    assert merge_and_count_inserts() == 0
    assert tuples(config_table.read()) == rows_after_first_merge


def test_rerunning_volume_merge_leaves_counts_unchanged(spark, small_dir, tmp_path):
    first, second = (
        tuples(volume.merge_volume_history(spark, small_dir, out_dir=tmp_path))
        for _ in range(2)
    )
    assert {row[4] for row in first} == {"INSERTED", "UPDATED", "KEPT"}
    assert second == [
        (table, day, count, count, "KEPT") for table, day, count, _, _ in first
    ]


def test_quarantine_split_routes_each_row_to_exactly_one_output(
    spark, awkward_dir, tmp_path
):
    warehouse = Warehouse(spark, awkward_dir)
    moves_df = warehouse.read("stock_moves")
    quarantine = Quarantine(spark, str(tmp_path), moves_df.schema)
    quarantine.split(moves_df, warehouse.row_checks("stock_moves", "HIGH"))
    assert not quarantine.clean().isEmpty()
    assert tuples(
        quarantine.clean().union(quarantine.held().drop("failed_check_ids"))
    ) == tuples(moves_df)
    quarantine.split(moves_df, warehouse.row_checks("stock_moves", "UNUSED"))
    assert (quarantine.clean().count(), quarantine.held().count()) == (
        moves_df.count(),
        0,
    )


def test_publish_gate_reevaluates_changed_partitions(spark, tmp_path, database):
    day1, day2 = date(2024, 1, 1), date(2024, 1, 2)

    def run_gate(rows, checks=(Check(7, model.NULL_CHECK, column_names="id"),)):
        rows = create_df(spark, "id INT, load_date DATE", rows)
        gate = PublishGate(spark, str(tmp_path), rows.schema)
        gate.run(rows, RowChecks(checks, rows.schema, F.col("load_date")))
        return tuples(gate.published.read()), tuples(
            gate.decisions.read().select("load_date", "held_by")
        )

    assert run_gate([(1, day1), (None, day2), (3, None)]) == (
        [(1, day1)],
        [(day1, []), (day2, [7])],
    )
    ParquetFolder(spark, tmp_path).register("published", database)
    assert run_gate([(2, day2)]) == ([(1, day1), (2, day2)], [(day1, []), (day2, [])])
    assert run_gate([(1, day1), (None, day1)]) == (
        [(2, day2)],
        [(day1, [7]), (day2, [])],
    )
    assert tuples(spark.table(f"{database}.published")) == [(2, day2)]
    assert tuples(ParquetFolder(spark, tmp_path).read("published")) == [(2, day2)]
    assert run_gate([(None, day1)], checks=()) == (
        [(2, day2), (None, day1)],
        [(day1, []), (day2, [])],
    )


def test_publish_gate_writes_one_file_per_changed_day_regardless_of_input_partitioning(
    spark, tmp_path
):
    df = spark.range(800, numPartitions=16).selectExpr(
        "id", "DATE '2024-01-01' + int(id % 5) AS load_date"
    )
    gate = PublishGate(spark, str(tmp_path), df.schema)
    for batch_df in (df, df.repartition(3), df.replace(10, -10)):
        gate.run(batch_df, RowChecks([], df.schema, F.col("load_date")))
    assert len(list(tmp_path.glob("published/*/load_date=*/*.parquet"))) == 5 + 1
    assert tuples(gate.published.read()) == tuples(df.replace(10, -10))


def test_rerunning_merge_does_not_duplicate_rejects(spark, awkward_dir, tmp_path):
    warehouse = Warehouse(spark, awkward_dir)
    moves_df = warehouse.read("stock_moves")
    for _ in range(2):
        routing.merge_valid_moves(spark, awkward_dir, out_dir=tmp_path)
    rejects_df = LatestRecordTable(
        spark, str(tmp_path), moves_df.schema, "move_id", DELIVERY_ORDER
    ).rejects.read()
    invalid_df = moves_df.filter(
        F.col("move_id").isNull()
        | warehouse.row_checks("stock_moves", "HIGH").any_violated()
    )
    assert tuples(rejects_df.drop("batch")) == tuples(invalid_df)


def test_merge_rewrites_only_key_ranges_with_inserts_or_updates(spark, tmp_path):
    schema = "id BIGINT, version INT, amount INT"
    first_df = create_df(
        spark, schema, [(-150, 1, 1), (1, 5, 1), (2, 5, 1), (3, 5, 1), (250, 1, 1)]
    )
    second_df = create_df(
        spark,
        schema,
        [(1, 4, 2), (2, 6, 2), (2, 7, 3), (3, 6, 0), (4, 1, 2), (250, 0, 9)],
    )
    checks = RowChecks(
        [Check(1, model.POSITIVE_CHECK, column_names="amount")],
        first_df.schema,
        F.current_date(),
    )
    table = LatestRecordTable(
        spark, str(tmp_path), first_df.schema, "id", ["version"], keys_per_range=100
    )
    table.merge("first", first_df, checks)
    for _ in range(2):
        table.merge("second", second_df, checks)
    assert sorted(tuples(table.read())) == [
        (-150, 1, 1),
        (1, 5, 1),
        (2, 7, 3),
        (3, 5, 1),
        (4, 1, 2),
        (250, 1, 1),
    ]
    assert [
        path.name for path in tmp_path.glob("current/table_version=[2-9]/key_range=*")
    ] == ["key_range=0"]


def test_merge_handles_updates_duplicates_nulls_and_empty_batches(spark, tmp_path):
    schema = "id BIGINT, version INT"

    def merge(batch_id: str, rows: list[tuple]) -> list[str]:
        """Merge ``rows`` and return the names of the key range partitions written."""
        existing_paths = set(tmp_path.glob("current/*/key_range=*"))
        rows = create_df(spark, schema, rows)
        table.merge(batch_id, rows, RowChecks([], rows.schema, F.current_date()))
        return sorted(
            path.name
            for path in set(tmp_path.glob("current/*/key_range=*")) - existing_paths
        )

    table = LatestRecordTable(
        spark,
        str(tmp_path),
        create_df(spark, schema, []).schema,
        "id",
        ["version"],
        keys_per_range=10,
    )
    assert merge("empty", []) == []
    assert len(merge("first", [(1, None), (9, 5), (19, 5), (29, 5), (39, 5)] * 2)) == 4
    # Keys at or below each range's stored max: an update (0), an insert (1), nothing newer (2, 3). Range 4 is new.
    second_batch = [
        (1, 1),
        (9, 4),
        (11, 1),
        (19, 5),
        (29, None),
        (29, 5),
        (39, 5),
        (45, None),
        (None, 1),
    ] * 2
    assert merge("second", second_batch) == [
        "key_range=0",
        "key_range=1",
        "key_range=4",
    ]
    assert merge("third", [(45, None), (46, 1)]) == ["key_range=4"]
    assert (
        merge("second", second_batch)
        == merge("empty", [])
        == merge("keyless", [(None, None)])
        == []
    )
    assert dict(tuples(table.read())) == {
        1: 1,
        9: 5,
        11: 1,
        19: 5,
        29: 5,
        39: 5,
        45: None,
        46: 1,
    }
    assert table.read().count() == 8
    assert tuples(table.rejects.read()) == [
        (None, 1, "second"),
        (None, 1, "second"),
        (None, None, "keyless"),
    ]


def test_compacted_log_partition_is_readable_independently(
    spark, awkward_dir, tmp_path
):
    audit_log.compact_results(spark, awkward_dir, out_dir=tmp_path)
    (partition_dir,) = Path(tmp_path).glob("compacted_results/*/run_date=2024-02-10")
    source_df = (
        Warehouse(spark, awkward_dir)
        .read("check_results")
        .filter("date(start_time) = '2024-02-10'")
    )
    assert tuples(spark.read.parquet(str(partition_dir))) == tuples(
        source_df.dropDuplicates(["query_id"])
    )
    assert len(list(partition_dir.glob("*.parquet"))) == 1
