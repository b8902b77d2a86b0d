"""Convert the check outcomes of a run into audit records."""

import json
import uuid
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck import schemas
from tablecheck.functions.rules import format_rule_label
from tablecheck.model import DUPLICATE_BREACH, DUPLICATE_CHECK, ERROR, FAIL
from tablecheck.operators.row_checks import add_threshold_verdict
from tablecheck.plans.measure import CheckOutcome, RunOptions, query_id
from tablecheck.sources.frames import create_local_df

CHECK_RECORD_SCHEMA = f"check_id BIGINT, {schemas.AUDIT_RECORD}"

WHOLE_TABLE_MODE = "SPARK"
LOAD_DAY_MODE = "SPARK_INCREMENTAL"


def build_audit_records(
    spark: SparkSession,
    outcomes: Iterable[CheckOutcome],
    options: RunOptions,
    run_id: str,
) -> DataFrame:
    """Return one row per outcome, with ``check_id`` and the 29 audit columns.

    Checks that shared a scan have the same start and end times. ``query_id`` is the run id followed by
    the check id, and tags the check's jobs in the Spark application recorded in ``warehouse_name``.
    """
    now = datetime.now()
    run_metadata = {
        "warehouse_name": spark.conf.get("spark.app.name", None),
        "source_type": "TABLE",
        "execution_mode": (
            WHOLE_TABLE_MODE if options.date_column is None else LOAD_DAY_MODE
        ),
        "created_timestamp": now,
        "updated_timestamp": now,
    }
    outcomes_df = create_local_df(
        spark,
        ({**_outcome_to_record(o, options, run_id), **run_metadata} for o in outcomes),
        CHECK_RECORD_SCHEMA,
    )
    has_error = F.col("error_message").isNotNull()
    return (
        add_threshold_verdict(outcomes_df)
        .withColumns(
            {
                "passed_record_count": F.when(has_error, 0).otherwise(
                    F.col("passed_record_count")
                ),
                "rule_status": F.when(has_error, ERROR).otherwise(F.col("rule_status")),
                "source_location": F.concat_ws(
                    ".", "database_name", "schema_name", "table_name"
                ),
            }
        )
        .withColumn("is_threshold_breached", F.col("rule_status") == FAIL)
    )


def add_duplicate_breach_detail(records_df: DataFrame) -> DataFrame:
    """Set ``error_message`` to a JSON summary for each duplicate check that breached its threshold."""
    detail = F.struct(
        F.lit(DUPLICATE_BREACH).alias("reason"),
        F.transform(F.split("column_name", ","), lambda name: F.trim(name)).alias(
            "columns_checked"
        ),
        F.col("failed_record_count").alias("duplicate_groups"),
        F.col("total_record_count").alias("total_count"),
        F.round("failure_percentage", 4).alias("failure_percentage"),
        F.col("threshold").alias("threshold_allowed"),
    )
    is_breached = (F.col("rule_type") == DUPLICATE_CHECK) & F.col(
        "is_threshold_breached"
    )
    return records_df.withColumn(
        "error_message",
        F.when(is_breached, F.to_json(detail)).otherwise(F.col("error_message")),
    )


def new_run_id() -> str:
    return uuid.uuid4().hex


def _outcome_to_record(
    outcome: CheckOutcome, options: RunOptions, run_id: str
) -> dict[str, object]:
    check = outcome.check
    return {
        "check_id": check.check_id,
        "rule_id": check.rule_id,
        "rule_type": check.rule_type,
        "database_name": check.database_name,
        "schema_name": check.schema_name,
        "table_name": check.table_name,
        "column_name": check.column_names,
        "rule_expression": format_rule_label(check, options.rules),
        "threshold": check.threshold,
        "severity": check.severity,
        "is_active": check.is_active,
        "executed_by": check.created_by,
        "query_id": query_id(run_id, check),
        "total_record_count": outcome.total,
        "failed_record_count": outcome.failed,
        "failed_sample_data": "[" + ",".join(outcome.samples) + "]",
        "error_message": (
            None
            if outcome.error is None
            else json.dumps(outcome.error, ensure_ascii=False)
        ),
        "start_time": outcome.started,
        "end_time": outcome.ended,
        "execution_duration_sec": (outcome.ended - outcome.started).total_seconds(),
    }
