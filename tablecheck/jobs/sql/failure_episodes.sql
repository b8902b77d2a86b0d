-- uses: records
WITH placed AS (
    SELECT *, lead(start_time) OVER series AS next_time, row_number() OVER series AS position,
           position - count(*) FILTER (rule_status = 'FAIL') OVER series AS episode
    FROM records
    WHERE rule_status IN ('PASS', 'FAIL')
    WINDOW series AS (PARTITION BY source_location, rule_id, column_name ORDER BY start_time, query_id)
)
SELECT arg_min(query_id, position) AS first_query_id, source_location, rule_id, column_name,
       min(start_time) AS started_at, count(*) AS fail_count, max(failure_percentage) AS worst_fraction,
       arg_max_null(next_time, position) AS recovered_at
FROM placed
WHERE rule_status = 'FAIL'
GROUP BY source_location, rule_id, column_name, episode
