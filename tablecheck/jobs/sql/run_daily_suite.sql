-- uses: config_checks, findings, judged
WITH failures AS (
    SELECT check_id FROM judged WHERE violated AND load_date = DATE '2024-03-01'
    UNION ALL
    SELECT check_id FROM checked_keys WHERE load_date = DATE '2024-03-01'
    GROUP BY check_id, key HAVING count(*) > 1
),
counted AS (
    SELECT c.*,
           (SELECT count(*) FROM target_rows r WHERE r.target = c.target AND load_date = DATE '2024-03-01') AS total,
           (SELECT count(*) FROM failures f WHERE f.check_id = c.check_id) AS failed
    FROM findings c
    WHERE rule_type IN ('NULL_CHECK', 'RANGE_CHECK', 'MIN_LENGTH_CHECK', 'DUPLICATE_CHECK')
)
SELECT check_id, table_name, rule_type,
       CASE WHEN target IS NOT NULL THEN total END AS total_record_count,
       failed AS failed_record_count,
       CASE WHEN finding = 'OK' THEN total - failed ELSE 0 END AS passed_record_count,
       CASE WHEN finding = 'OK' THEN failed / total ELSE 0 END AS failure_percentage,
       CASE WHEN finding <> 'OK' THEN 'ERROR' WHEN failed / total > threshold THEN 'FAIL' ELSE 'PASS' END
           AS rule_status
FROM counted
WHERE target IS NULL OR total > 0
