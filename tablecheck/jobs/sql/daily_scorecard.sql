-- uses: records
WITH kept AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (
        PARTITION BY run_date, source_location, rule_id, column_name ORDER BY start_time DESC, query_id DESC) = 1
)
SELECT run_date,
       CASE grouping(database_name, schema_name, table_name)
           WHEN 0 THEN 'TABLE' WHEN 1 THEN 'SCHEMA' WHEN 3 THEN 'DATABASE' ELSE 'ALL' END AS scope,
       database_name, schema_name, table_name,
       count(*) FILTER (rule_status = 'PASS') AS pass_count,
       count(*) FILTER (rule_status = 'FAIL') AS fail_count,
       count(*) FILTER (rule_status = 'ERROR') AS error_count,
       count(*) FILTER (rule_status = 'FAIL' AND severity = 'HIGH') AS high_fail_count,
       pass_count / nullif(pass_count + fail_count + error_count, 0) AS pass_rate
FROM kept
GROUP BY run_date, ROLLUP (database_name, schema_name, table_name)
