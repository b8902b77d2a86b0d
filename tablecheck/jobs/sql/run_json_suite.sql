-- uses: suite_rules, suite_checks, findings, judged
WITH failures AS (
    SELECT check_id FROM judged WHERE violated
    UNION ALL
    SELECT check_id FROM checked_keys GROUP BY check_id, key HAVING count(*) > 1
),
counted AS (
    SELECT c.*,
           (SELECT count(*) FROM target_rows r WHERE r.target = c.target) AS total,
           (SELECT count(*) FROM failures f WHERE f.check_id = c.check_id) AS failed
    FROM findings c
)
SELECT file_name, rule_no, rule_type,
       CASE WHEN target IS NOT NULL THEN total END AS total_record_count,
       failed AS failed_record_count,
       CASE WHEN finding = 'OK' THEN total - failed ELSE 0 END AS passed_record_count,
       CASE WHEN total > 0 THEN failed / total ELSE 0 END AS failure_percentage,
       CASE WHEN finding <> 'OK' THEN 'ERROR' WHEN failure_percentage > threshold THEN 'FAIL' ELSE 'PASS' END
           AS rule_status,
       CASE WHEN rule_type = 'DUPLICATE_CHECK' AND rule_status = 'FAIL' THEN 'DUPLICATE_THRESHOLD_BREACH' END
           AS breach_reason
FROM counted
