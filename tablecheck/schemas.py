"""Schema definitions for the control tables, the logs and the JSON suite files."""

RULE_CATALOG = "rule_id STRING, rule_name STRING"

_CHECK_CONFIG = """
    check_id BIGINT, family STRING, database_name STRING, schema_name STRING, table_name STRING,
    rule_id STRING, column_names STRING, min_value {bound}, max_value {bound}, threshold DOUBLE,
    severity STRING, is_active BOOLEAN, created_by STRING, create_date TIMESTAMP_NTZ,
    pattern STRING, custom_sql STRING
"""
CHECK_CONFIG = _CHECK_CONFIG.format(bound="BIGINT")

# Suite files allow fractional bounds, so the merged configuration must support them too.
MERGED_CHECK_CONFIG = _CHECK_CONFIG.format(bound="DOUBLE")

AUDIT_RECORD = """
    rule_id STRING, rule_type STRING, database_name STRING, schema_name STRING, table_name STRING,
    column_name STRING, rule_expression STRING, threshold DOUBLE, severity STRING,
    total_record_count BIGINT, failed_record_count BIGINT, passed_record_count BIGINT,
    failure_percentage DOUBLE, rule_status STRING, is_threshold_breached BOOLEAN,
    start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ, execution_duration_sec DOUBLE,
    query_id STRING, warehouse_name STRING, source_type STRING, source_location STRING,
    failed_sample_data STRING, error_message STRING, is_active BOOLEAN, executed_by STRING,
    execution_mode STRING, created_timestamp TIMESTAMP_NTZ, updated_timestamp TIMESTAMP_NTZ
"""

# Schema of the JSON in error_message when a duplicate check breaches its threshold.
BREACH_DETAIL = """
    reason STRING, columns_checked ARRAY<STRING>, duplicate_groups BIGINT, total_count BIGINT,
    failure_percentage DOUBLE, threshold_allowed DOUBLE
"""

DAILY_VERDICT = """
    check_id BIGINT, load_date DATE, total_record_count BIGINT, failed_record_count BIGINT,
    failure_percentage DOUBLE, rule_status STRING
"""

VOLUME_HISTORY = "table_name STRING, load_date DATE, record_count BIGINT"

VOLUME_VERDICT = """
    table_name STRING, run_date DATE, today_count BIGINT, yesterday_count BIGINT, baseline DOUBLE,
    day_drop DOUBLE, baseline_drop DOUBLE, status STRING
"""

# Keys are case-sensitive. Settings are read as strings, so a type mismatch affects only the rule it appears in.
SUITE_FILE = """
    family STRING, database STRING, schema STRING, table STRING,
    table_rules ARRAY<STRUCT<rule_id: STRING, rule: STRING, columns: STRING, threshold: STRING>>,
    columns ARRAY<STRUCT<column: STRING, rules: ARRAY<STRUCT<
        rule_id: STRING, rule: STRING, min_value: STRING, max_value: STRING, min_length: STRING,
        threshold: STRING>>>>,
    SEVERITY STRING, IS_ACTIVE STRING, CREATED_BY STRING, CREATED_DATE STRING
"""

CATALOG_FILE = "ARRAY<STRUCT<RULE_ID: STRING, RULE_TYPE: STRING>>"
