-- uses: daily_counts
SELECT d.table_name, d.load_date, d.record_count, median(e.record_count::DOUBLE) AS baseline,
       CASE WHEN d.record_count < baseline THEN 'DROP' ELSE 'SPIKE' END AS direction
FROM daily_counts d JOIN daily_counts e
  ON e.table_name = d.table_name AND d.load_date - e.load_date IN (7, 14, 21, 28)
GROUP BY d.table_name, d.load_date, d.record_count
HAVING count(*) >= 2 AND baseline > 0 AND (d.record_count < baseline / 2 OR d.record_count > baseline * 1.5)
