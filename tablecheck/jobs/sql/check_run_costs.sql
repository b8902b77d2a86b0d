-- uses: records
WITH shares AS (
    SELECT *, floor(
        execution_duration_sec * 1e6 / count(*) OVER (PARTITION BY source_location, start_time, end_time) + 0.5
    )::BIGINT AS micros
    FROM records
)
SELECT source_location, rule_id, column_name, count(*) AS run_count,
       count(*) FILTER (rule_status = 'FAIL') AS fail_count, sum(total_record_count)::BIGINT AS rows_checked,
       sum(micros) / 1e6 AS total_sec, max(micros) / 1e6 AS slowest_sec,
       total_sec / nullif(fail_count, 0) AS sec_per_failure
FROM shares
GROUP BY source_location, rule_id, column_name
