-- uses: config_checks, findings, judged
SELECT check_id, load_date, count(*) AS total_record_count, count(*) FILTER (violated) AS failed_record_count,
       failed_record_count / total_record_count AS failure_percentage,
       CASE WHEN failure_percentage > threshold THEN 'FAIL' ELSE 'PASS' END AS rule_status
FROM judged
WHERE target = 'stock_moves' AND load_date IS NOT NULL
GROUP BY check_id, load_date, threshold
