-- uses: records
SELECT query_id, source_location, rule_id, column_name, start_time AS opened_at,
       min(start_time) FILTER (rule_status = 'PASS')
           OVER (series ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS closed_at
FROM records
WINDOW series AS (PARTITION BY source_location, rule_id, column_name ORDER BY start_time, query_id)
QUALIFY rule_status <> 'PASS'
    AND lag(rule_status, 1) OVER series <> 'PASS'
    AND lag(rule_status, 2) OVER series <> 'PASS'
    AND lag(rule_status, 3, 'PASS') OVER series = 'PASS'
