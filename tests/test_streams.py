"""Test that streaming jobs match batch results despite out-of-order data, restarts and crashes."""

import shutil
from dataclasses import replace
from datetime import date, datetime
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tablecheck import Check, ParquetFolder, model
from tablecheck.jobs import get_all_jobs, streams
from tablecheck.jobs.sql import get_job_sql
from tablecheck.jobs.warehouse import STOCK_MOVES
from tablecheck.operators.row_checks import RowChecks
from tablecheck.operators.trends import bad_streaks
from tablecheck.streaming import alerts
from tablecheck.streaming.matching import unmatched_monitor
from tablecheck.streaming.monitor import (
    ROCKSDB_STATE_SETTINGS,
    ChangeLog,
    Monitor,
    ParquetSink,
)
from tablecheck.streaming.validation import (
    quarantine_monitor,
    read_routed_tables,
    verdict_monitor,
)
from tests.helpers import assert_same_table, create_df, query, tuples

FEEDS = ["stock_moves", "purchase_lines", "check_results"]
STREAM_JOBS = [name for name in get_all_jobs() if name.startswith("stream_")]


def write_next_feed_files(source_dir: str, landing_dir: Path, part: int) -> None:
    """Copy one part file per feed to the landing directory. Each file has rows from across the date range."""
    for feed in FEEDS:
        (landing_dir / f"{feed}.parquet").mkdir(exist_ok=True)
        shutil.copyfile(
            f"{source_dir}/{feed}.parquet/part-{part}.parquet",
            landing_dir / f"{feed}.parquet/{part}.parquet",
        )


@pytest.fixture(autouse=True)
def frequent_compaction(monkeypatch):
    monkeypatch.setattr(ChangeLog, "COMPACT_EVERY", 2)


@pytest.fixture
def landing(awkward_dir, tmp_path):
    ignore_feeds = shutil.ignore_patterns(*(f"{feed}.parquet" for feed in FEEDS))
    return Path(shutil.copytree(awkward_dir, tmp_path / "landing", ignore=ignore_feeds))


@pytest.fixture
def crash(monkeypatch):
    """Return a runner that crashes a job after it writes a batch but before Spark commits the checkpoint."""
    original_start = Monitor.start

    def start_and_crash(monitor):
        def write_batch_and_crash(batch_df, batch_id):
            monitor.on_batch(batch_df, batch_id)
            raise ConnectionError("made-up crash")

        if isinstance(monitor.on_batch, ParquetSink):
            # Let the sink commit the batch, then delete its entry from the checkpoint commit log.
            original_start(monitor).awaitTermination()
            commits_dir = Path(monitor.folder, "progress/commits")
            latest_batch_id = max(
                int(commit_file.name) for commit_file in commits_dir.glob("[0-9]*")
            )
            for name in (f"{latest_batch_id}", f".{latest_batch_id}.crc"):
                (commits_dir / name).unlink()
            raise StreamingQueryException("made-up crash")
        return original_start(replace(monitor, on_batch=write_batch_and_crash))

    def run_with_crash(job):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(Monitor, "start", start_and_crash)
            job()

    return run_with_crash


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, awkward_dir, landing, tmp_path, crash, name
):
    def run_job():
        return get_all_jobs()[name](spark, str(landing), out_dir=tmp_path / "out")

    write_next_feed_files(awkward_dir, landing, 2)
    assert_same_table(run_job(), query(landing, get_job_sql(name)))
    write_next_feed_files(awkward_dir, landing, 0)
    crash(run_job)
    write_next_feed_files(awkward_dir, landing, 1)
    expected = query(awkward_dir, get_job_sql(name))
    assert_same_table(run_job(), expected)
    assert_same_table(run_job(), expected)
    assert all(spark.conf.get(key, None) is None for key in ROCKSDB_STATE_SETTINGS)


def test_alert_state_persists_across_batches(spark, awkward_dir, tmp_path):
    """Batches arrive in event-time order, so streaks span batches. A few records are one or two batches late."""
    delay = (
        F.when(F.col("query_id").endswith("77"), 2)
        .when(F.col("query_id").endswith("3"), 1)
        .otherwise(0)
    )
    arrival_batch = F.least(F.floor(F.dayofmonth("start_time") / 5) + delay, F.lit(6))
    results_df = ParquetFolder(spark, awkward_dir).read("check_results")
    for batch_id in range(7):
        results_df.filter(arrival_batch == batch_id).write.mode("append").parquet(
            f"{tmp_path}/in/check_results.parquet"
        )
        alerts_df = streams.stream_failure_alerts(
            spark, f"{tmp_path}/in", out_dir=tmp_path
        )
        assert_same_table(
            alerts_df, query(tmp_path / "in", get_job_sql("stream_failure_alerts"))
        )


def test_unmatched_receipt_is_retracted_when_order_line_arrives(
    spark, awkward_dir, tmp_path
):
    """All receipts arrive first, followed by the order lines in descending load date order."""
    shutil.copytree(
        f"{awkward_dir}/stock_moves.parquet", tmp_path / "in/stock_moves.parquet"
    )
    lines_df = ParquetFolder(spark, awkward_dir).read("purchase_lines")
    for date_filter in (
        "IS NULL",
        "> '2024-02-15'",
        "= '2024-02-15'",
        "< '2024-02-15'",
    ):
        lines_df.filter(f"load_date {date_filter}").write.mode("append").parquet(
            f"{tmp_path}/in/purchase_lines.parquet"
        )
        unmatched_df = streams.stream_unmatched_receipts(
            spark, f"{tmp_path}/in", out_dir=tmp_path
        )
        assert_same_table(
            unmatched_df,
            query(tmp_path / "in", get_job_sql("stream_unmatched_receipts")),
        )


def test_streams_start_with_empty_source_directories(spark, landing):
    for feed in FEEDS:
        (landing / f"{feed}.parquet").mkdir()
    assert all(
        get_all_jobs()[name](spark, str(landing)).isEmpty() for name in STREAM_JOBS
    )


def test_union_of_clean_and_quarantined_rows_matches_input(
    spark, small_dir, tmp_path, crash
):
    crash(lambda: streams.stream_quarantine(spark, small_dir, out_dir=tmp_path))
    streams.stream_quarantine(spark, small_dir, out_dir=tmp_path)
    lines_df = ParquetFolder(spark, small_dir).read("purchase_lines")
    clean_df, quarantined_df = read_routed_tables(
        spark, f"{tmp_path}/routed_lines", lines_df.schema
    )
    assert 0 < quarantined_df.count() < clean_df.count()
    assert tuples(clean_df.union(quarantined_df.drop("failed_check_ids"))) == tuples(
        lines_df
    )


def test_quarantine_creates_no_per_batch_directories_and_ignores_uncommitted_files(
    spark, awkward_dir, tmp_path
):
    folder = ParquetFolder(spark, awkward_dir)
    moves_df = folder.read("stock_moves")
    stream_df = folder.stream("stock_moves", STOCK_MOVES, files_per_batch=1)
    checks = RowChecks(
        [Check(1, model.NULL_CHECK, column_names="memo")],
        moves_df.schema,
        F.col("load_date"),
    )
    monitor = quarantine_monitor(stream_df, checks, str(tmp_path))
    monitor.catch_up()
    dir_names = {path.name for path in (tmp_path / "rows").rglob("*") if path.is_dir()}
    assert dir_names == {"_spark_metadata", "route=clean", "route=quarantine"}
    committed_file = next(tmp_path.glob("rows/route=quarantine/*.parquet"))
    shutil.copyfile(
        committed_file, committed_file.with_name("part-of-a-failed-task.parquet")
    )
    assert monitor.result().count() == moves_df.filter("memo IS NULL").count()


def test_late_record_replays_only_affected_series(spark, tmp_path, monkeypatch):
    schema = "source_location STRING, rule_id STRING, column_name STRING, start_time TIMESTAMP_NTZ, query_id STRING"
    replayed_counts = []

    def append_and_get_alerts(table_days):
        rows = [
            (table, "R", None, datetime(2024, 1, day), f"{table}{day}")
            for table, day in table_days
        ]
        failures_df = create_df(spark, schema, rows).withColumn(
            "rule_status", F.lit("FAIL")
        )
        failures_df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/in/log")
        stream_df = ParquetFolder(spark, tmp_path / "in").stream(
            "log", failures_df.schema
        )
        return tuples(
            alerts.alert_monitor(stream_df, 3, f"{tmp_path}/out")
            .catch_up()
            .select("query_id")
        )

    def spy_bad_streaks(records, keep):
        replayed_counts.append(
            dict(records.groupBy("source_location").count().collect())
        )
        return bad_streaks(records, keep)

    monkeypatch.setattr(alerts, "bad_streaks", spy_bad_streaks)
    assert append_and_get_alerts(product("ab", range(2, 12))) == [("a4",), ("b4",)]
    assert append_and_get_alerts([("a", 1), ("b", 12)]) == [("a3",), ("b4",)]
    # For series b, only the first three records of the streak are reprocessed with the new record.
    assert replayed_counts == [{"a": 10, "b": 10}, {"a": 11, "b": 4}]


def test_batch_reads_only_parent_partitions_that_can_match(spark, tmp_path):
    schema = "id INT, key INT, load_date DATE"

    def append_and_get_unmatched(**feeds):
        for name, rows in feeds.items():
            create_df(spark, schema, rows).coalesce(1).write.mode("append").parquet(
                f"{tmp_path}/in/{name}"
            )
        children_df, parents_df = (
            ParquetFolder(spark, tmp_path / "in").stream(name, schema) for name in feeds
        )
        return tuples(
            unmatched_monitor(
                children_df, parents_df, "id", "key", 2, f"{tmp_path}/out"
            )
            .catch_up()
            .select("id")
        )

    first_day, middle_day, last_day = (date(2024, 1, day) for day in (1, 10, 20))
    assert append_and_get_unmatched(
        children=[(1, 9, middle_day)], parents=[(0, 7, first_day), (0, 8, middle_day)]
    ) == [(1,)]
    # Corrupt the middle day's partition, so the batch fails if it reads it.
    (pruned_file,) = tmp_path.glob(f"out/parent_days/load_date={middle_day}/*.parquet")
    pruned_file.write_bytes(b"?")
    children = [(2, 7, date(2024, 1, 3)), (3, 7, date(2024, 1, 4)), (4, 6, last_day)]
    assert append_and_get_unmatched(
        children=children, parents=[(0, 6, last_day), (0, 9, date(2024, 1, 8))]
    ) == [(3,)]


def test_counts_are_recomputed_when_check_changes(spark, awkward_dir, tmp_path):
    folder = ParquetFolder(spark, awkward_dir)
    moves_df = folder.read("stock_moves").filter("load_date IS NOT NULL")
    for column in ("memo", "lotnum"):
        checks = RowChecks(
            [Check(1, model.NULL_CHECK, column_names=column)],
            moves_df.schema,
            F.col("load_date"),
        )
        monitor = verdict_monitor(
            folder.stream("stock_moves", STOCK_MOVES, files_per_batch=2),
            checks,
            str(tmp_path),
        )
        streaming_query = monitor.start(every="1 second")
        streaming_query.processAllAvailable()
        streaming_query.stop()
        assert (
            monitor.result().agg(F.sum("failed_record_count")).first()[0]
            == moves_df.filter(F.isnull(column)).count()
        )


def test_change_log_updates_and_deletes_rows(spark, tmp_path):
    schema = "id INT, state STRING"
    log = ChangeLog(spark, str(tmp_path / "log"), schema, ["id"])
    log.upsert(create_df(spark, schema, [(1, None), (2, "open"), (None, "open")]), 0)
    for _ in range(2):
        log.replace(
            log.read(1),
            create_df(spark, schema, [(1, None), (2, "closed"), (4, "open")]),
            1,
        )
    assert tuples(log.read()) == [(1, None), (2, "closed"), (4, "open")]
    assert tuples(log.read(1)) == [(1, None), (2, "open"), (None, "open")]

    # This batch triggers log compaction and is also replayed.
    for _ in range(2):
        log.replace(
            log.read(2).filter("id = 4"), create_df(spark, schema, [(5, "open")]), 2
        )
    assert tuples(log.read()) == [(1, None), (2, "closed"), (5, "open")]
    assert spark.read.parquet(str(max((tmp_path / "log").iterdir()))).count() == 3 + 2
