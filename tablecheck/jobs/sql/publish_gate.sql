-- uses: config_checks, findings, judged
WITH failing AS (
    SELECT load_date, check_id
    FROM judged j JOIN checks c USING (check_id)
    WHERE target = 'stock_moves' AND c.severity = 'HIGH'
    GROUP BY load_date, check_id, j.threshold
    HAVING count(*) FILTER (violated) / count(*) > j.threshold
),
days AS (
    SELECT load_date, count(*) AS row_count FROM stock_moves WHERE load_date IS NOT NULL GROUP BY load_date
)
SELECT load_date, row_count, count(check_id) AS failed_checks,
       CASE WHEN failed_checks = 0 THEN 'PUBLISHED' ELSE 'HELD' END AS decision,
       CASE WHEN failed_checks = 0 THEN row_count ELSE 0 END AS published_rows
FROM days LEFT JOIN failing USING (load_date)
GROUP BY load_date, row_count
