-- uses: records, daily_counts
SELECT t.table_name, t.load_date, y.record_count AS yesterday_count, t.record_count AS today_count,
       count(*) AS passed_checks
FROM daily_counts t
JOIN daily_counts y ON y.table_name = t.table_name AND y.load_date = t.load_date - 1
JOIN records r ON r.table_name = t.table_name AND r.run_date = t.load_date
WHERE y.record_count > 0 AND 2 * t.record_count < y.record_count
GROUP BY ALL
HAVING bool_and(rule_status = 'PASS')
