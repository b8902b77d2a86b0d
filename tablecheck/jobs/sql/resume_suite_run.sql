-- uses: config_checks, findings, judged
SELECT check_id, CASE WHEN target = 'item_master' THEN 1 ELSE 2 END AS attempt,
       count(*) AS total_record_count, count(*) FILTER (violated) AS failed_record_count,
       CASE WHEN failed_record_count / total_record_count > threshold THEN 'FAIL' ELSE 'PASS' END AS rule_status
FROM judged
WHERE load_date = DATE '2024-03-01'
GROUP BY check_id, target, threshold
