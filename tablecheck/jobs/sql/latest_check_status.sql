-- uses: records
SELECT source_location, rule_id, column_name, query_id, start_time, rule_status, failure_percentage,
       max(start_time) FILTER (rule_status = 'PASS') OVER series AS last_pass_time
FROM records
WINDOW series AS (PARTITION BY source_location, rule_id, column_name)
QUALIFY row_number() OVER (series ORDER BY start_time DESC, query_id DESC) = 1
