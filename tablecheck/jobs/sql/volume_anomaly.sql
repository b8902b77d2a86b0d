-- uses: daily_counts
SELECT table_name, load_date, record_count,
       (sum(record_count) OVER previous)::DOUBLE / count(*) OVER previous AS baseline,
       CASE WHEN baseline <> 0 THEN (baseline - record_count) / baseline ELSE 0 END AS drop_fraction,
       drop_fraction > 0.5 AS is_anomaly
FROM daily_counts
WINDOW previous AS (PARTITION BY table_name ORDER BY load_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
