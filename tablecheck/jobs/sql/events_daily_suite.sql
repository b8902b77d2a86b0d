WITH day AS (
    SELECT * FROM events WHERE ts::DATE = DATE '2024-01-15'
),
failures AS (
    SELECT 'DUPLICATE_CHECK' AS rule_type, 0::DOUBLE AS threshold, count(*) AS failed
    FROM (SELECT 1 FROM day GROUP BY user_id, event_type HAVING count(*) > 1)
    UNION ALL SELECT 'NULL_CHECK', 0.2, count(*) FROM day WHERE user_id IS NULL
    UNION ALL SELECT 'RANGE_CHECK', 0.2, count(*) FROM day WHERE value < 1 OR value > 100 OR isnan(value)
    UNION ALL SELECT 'MIN_LENGTH_CHECK', 0, count(*) FROM day WHERE length(event_type) < 5
)
SELECT rule_type, total AS total_record_count, failed AS failed_record_count,
       total - failed AS passed_record_count, failed / total AS failure_percentage,
       CASE WHEN failed / total > threshold THEN 'FAIL' ELSE 'PASS' END AS rule_status
FROM (SELECT *, (SELECT count(*) FROM day) AS total FROM failures)
WHERE total > 0
