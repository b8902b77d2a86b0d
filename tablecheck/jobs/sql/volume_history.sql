-- uses: target_days
SELECT table_name, load_date, count(*) AS record_count FROM target_days WHERE load_date IS NOT NULL GROUP BY ALL
