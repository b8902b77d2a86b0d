-- uses: config_checks, findings, judged
WITH verdicts AS (
    SELECT check_id, threshold, load_date, violated FROM judged
    UNION ALL
    SELECT check_id, threshold, load_date,
           list_count(key) = len(key) AND count(*) OVER (PARTITION BY check_id, load_date, key) > 1
    FROM checked_keys
)
SELECT check_id, load_date, count(*) AS total_record_count, count(*) FILTER (violated) AS failed_record_count,
       failed_record_count / total_record_count AS failure_percentage,
       CASE WHEN failure_percentage > threshold THEN 'FAIL' ELSE 'PASS' END AS rule_status
FROM verdicts
WHERE load_date IS NOT NULL
GROUP BY check_id, load_date, threshold
