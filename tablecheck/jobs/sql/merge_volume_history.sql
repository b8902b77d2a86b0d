-- uses: target_days, daily_counts
WITH fresh AS (
    SELECT table_name, load_date, count(*) AS n FROM target_days WHERE load_date IS NOT NULL GROUP BY ALL
)
SELECT table_name, load_date, coalesce(n, d.record_count) AS record_count, d.record_count AS previous_count,
       CASE WHEN d.record_count IS NULL THEN 'INSERTED' WHEN n <> d.record_count THEN 'UPDATED' ELSE 'KEPT' END
           AS change_type
FROM daily_counts d FULL JOIN fresh USING (table_name, load_date)
