-- uses: records
SELECT query_id, source_location, rule_id, column_name, start_time, rule_status, failure_percentage,
       coalesce(sum(failed_record_count) OVER previous / nullif(sum(total_record_count) OVER previous, 0), 0)
           AS baseline
FROM records
WHERE rule_status IN ('PASS', 'FAIL')
WINDOW previous AS (
    PARTITION BY source_location, rule_id, column_name ORDER BY start_time, query_id
    ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER previous = 7 AND failure_percentage > 2 * baseline
