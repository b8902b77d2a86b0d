-- uses: config_checks, findings, judged
SELECT check_id, c.target AS table_name, count(row_no) AS total_record_count,
       count(*) FILTER (violated) AS failed_record_count,
       total_record_count - failed_record_count AS passed_record_count,
       coalesce(failed_record_count / nullif(total_record_count, 0), 0) AS failure_percentage,
       CASE WHEN failure_percentage > c.threshold THEN 'FAIL' ELSE 'PASS' END AS rule_status
FROM row_checks c LEFT JOIN judged USING (check_id)
GROUP BY check_id, c.target, c.threshold
