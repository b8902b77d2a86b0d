"""Generate alerts from a stream of audit records."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecheck.operators.audit_log import SERIES_KEY, SERIES_ORDER, run_date
from tablecheck.operators.skew import salted_lookup_join
from tablecheck.operators.trends import bad_streaks
from tablecheck.sources.daily import DatePartitionedTable
from tablecheck.sources.scratch import checkpoint
from tablecheck.streaming.monitor import ChangeLog, Monitor

# One row per failure streak. A streak becomes an alert once query_id and opened_at are set.
STREAK_SCHEMA = """
    query_id STRING, source_location STRING, rule_id STRING, column_name STRING,
    opened_at TIMESTAMP_NTZ, closed_at TIMESTAMP_NTZ,
    first_records ARRAY<STRUCT<start_time: TIMESTAMP_NTZ, query_id: STRING, rule_status: STRING>>
"""


def alert_monitor(records: DataFrame, failure_threshold: int, folder: str) -> Monitor:
    """Maintain alerts that open after ``failure_threshold`` consecutive failures and close on the next pass.

    A late record can open, close, move or cancel an alert anywhere in its series, and a series'
    full history is too large for per-key state. Check results are therefore stored in a narrow table
    partitioned by run date. A batch recomputes only the affected series, each from its earliest date
    in the batch. The only older data needed is the first records of the streak in progress on that date.
    """
    spark = records.sparkSession
    results_df = records.select(*SERIES_KEY, *SERIES_ORDER, "rule_status")
    history_table = DatePartitionedTable(
        spark,
        f"{folder}/verdict_history",
        results_df.select("*", run_date()).schema,
        "run_date",
    )
    # Including closed_at in the key lets the filter for open streaks be pushed down to the scan.
    streaks_log = ChangeLog(
        spark, f"{folder}/alerts", STREAK_SCHEMA, ["first_records", "closed_at"]
    )
    series_key = F.struct(*SERIES_KEY).alias("series")

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df.select("*", run_date()))
        # A retried batch is appended twice, which is safe because each query_id is counted once.
        history_table.append(batch_df.hint("rebalance", "run_date"))
        affected_series_df = checkpoint(
            batch_df.groupBy(series_key).agg(F.min(run_date()).alias("since"))
        )
        (min_date,) = affected_series_df.agg(F.min("since")).first()
        if min_date is None:
            return

        def filter_affected_series(
            df: DataFrame, date_filter: Callable[[Column], Column]
        ) -> DataFrame:
            """Prune the scan by the batch's earliest date, then filter by each affected series' earliest date."""
            pruned_df = df.filter(date_filter(F.lit(min_date))).select("*", series_key)
            return (
                salted_lookup_join(pruned_df, affected_series_df, ["series"])
                .filter(date_filter(F.col("since")))
                .drop("series")
            )

        closed_date = F.to_date("closed_at")
        affected_streaks_df = checkpoint(
            filter_affected_series(
                streaks_log.read(batch_id),
                lambda day: closed_date.isNull() | (closed_date >= day),
            )
        )
        prior_records_df = affected_streaks_df.select(
            *SERIES_KEY, "since", F.inline("first_records")
        ).filter(run_date() < F.col("since"))
        recent_records_df = filter_affected_series(
            history_table.read(lambda day: day >= min_date),
            lambda day: run_date() >= day,
        ).drop("run_date")
        opening_record = F.get("first_records", failure_threshold - 1)
        recomputed_df = bad_streaks(
            recent_records_df.unionByName(prior_records_df), failure_threshold
        ).withColumns(
            {
                "query_id": opening_record["query_id"],
                "opened_at": opening_record["start_time"],
            }
        )
        streaks_log.replace(affected_streaks_df.drop("since"), recomputed_df, batch_id)

    def read_alerts() -> DataFrame:
        return streaks_log.read().filter("query_id IS NOT NULL").drop("first_records")

    return Monitor(results_df, folder, update_alerts, read_alerts)
