"""Check referential integrity between streams: each child row must have a recently loaded parent."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.functions.columns import all_not_null
from tablecheck.model import LOAD_DATE
from tablecheck.operators.skew import salted_lookup_join
from tablecheck.sources.daily import DatePartitionedTable
from tablecheck.sources.frames import collect_control_rows
from tablecheck.sources.scratch import checkpoint
from tablecheck.streaming.monitor import ChangeLog, Monitor

_EPOCH = date(1970, 1, 1)


def find_unmatched_children(
    child_df: DataFrame, parent_df: DataFrame, join_key: str, lookback_days: int
) -> DataFrame:
    """Return child rows with no matching parent loaded on the same date or up to ``lookback_days`` earlier."""
    parent_dates_df = parent_df.groupBy(join_key).agg(
        F.collect_set(LOAD_DATE).alias("_parent_days")
    )
    is_matched = F.exists(
        "_parent_days", lambda day: F.datediff(LOAD_DATE, day).between(0, lookback_days)
    )
    joined_df = salted_lookup_join(child_df, parent_dates_df, [join_key], "left")
    return joined_df.filter(~F.coalesce(is_matched, F.lit(False))).select(
        child_df.columns
    )


def unmatched_monitor(
    child_df: DataFrame,
    parent_df: DataFrame,
    id_column: str,
    join_key: str,
    lookback_days: int,
    folder: str,
) -> Monitor:
    """Maintain a table of ``find_unmatched_children`` results, regardless of which side arrives first.

    A stream-stream outer join would need a watermark, which drops late parents and never emits
    the final unmatched children. Instead, a child is reported immediately and retracted if its parent
    arrives. Only open findings and parent keys, partitioned by date, are stored. A batch reads only the
    partitions in its children's lookback windows and rechecks open findings against only its new parents.
    """
    spark, parent_df = child_df.sparkSession, parent_df.select(join_key, LOAD_DATE)
    parent_keys_table = DatePartitionedTable(
        spark, f"{folder}/parent_days", parent_df.schema, LOAD_DATE
    )
    findings_log = ChangeLog(
        spark, f"{folder}/unmatched", child_df.schema, [id_column, LOAD_DATE]
    )
    combined_df = child_df.withColumn("is_child", F.lit(True)).unionByName(
        parent_df.withColumn("is_child", F.lit(False)), allowMissingColumns=True
    )

    def update_findings(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        new_children_df = batch_df.filter("is_child").drop("is_child")
        new_parents_df = batch_df.filter("NOT is_child")
        # Keyed by is_child: scan earlier dates for a child's parents, later dates for findings a parent retracts.
        days_to_scan: dict[bool, set[int]] = {True: set(), False: set()}
        for is_child, day in collect_control_rows(
            batch_df.select("is_child", F.unix_date(LOAD_DATE)).distinct()
        ):
            days_to_scan[is_child].update(
                range(day - lookback_days, day + 1)
                if is_child
                else range(day, day + lookback_days + 1)
            )
        # A retried batch is appended twice, which is safe because duplicate parents do not affect matching.
        parent_keys_table.append(
            new_parents_df.select(parent_df.columns).hint("rebalance", LOAD_DATE)
        )
        known_parents_df = parent_keys_table.read(
            lambda day: (day - _EPOCH).days in days_to_scan[True]
        )
        open_findings_df = checkpoint(
            findings_log.read(batch_id).filter(
                F.unix_date(LOAD_DATE).isin(days_to_scan[False])
            )
        )
        new_unmatched_df = find_unmatched_children(
            new_children_df, known_parents_df, join_key, lookback_days
        )
        still_unmatched_df = find_unmatched_children(
            open_findings_df, new_parents_df, join_key, lookback_days
        )
        findings_log.replace(
            open_findings_df, new_unmatched_df.unionByName(still_unmatched_df), batch_id
        )

    return Monitor(
        combined_df.filter(all_not_null([join_key, LOAD_DATE])),
        folder,
        update_findings,
        findings_log.read,
    )
