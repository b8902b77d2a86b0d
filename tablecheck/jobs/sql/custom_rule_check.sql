WITH verdicts AS (
    SELECT 'ALLOWED_VALUES_CHECK' AS rule_type, load_date, currency NOT IN ('EUR', 'USD', 'GBP', 'SEK') AS violated
    FROM stock_moves
    UNION ALL SELECT 'NULL_CHECK', load_date, currency IS NULL FROM stock_moves
)
SELECT rule_type, load_date, count(*) AS total_record_count, count(*) FILTER (violated) AS failed_record_count,
       failed_record_count / total_record_count AS failure_percentage,
       CASE WHEN failure_percentage > 0.01 THEN 'FAIL' ELSE 'PASS' END AS rule_status
FROM verdicts
WHERE load_date IS NOT NULL
GROUP BY rule_type, load_date
