WITH calendar AS (
    SELECT table_name, unnest(generate_series(min(load_date), DATE '2024-03-01', INTERVAL 1 DAY))::DATE AS load_date
    FROM volume_log
    WHERE table_name IS NOT NULL AND load_date <= DATE '2024-03-01'
    GROUP BY table_name
),
missing AS (
    SELECT *, load_date - (row_number() OVER (PARTITION BY table_name ORDER BY load_date))::INT AS stretch
    FROM calendar ANTI JOIN volume_log USING (table_name, load_date)
)
SELECT table_name, min(load_date) AS first_missing, max(load_date) AS last_missing,
       count(*)::INT AS missing_days, last_missing = DATE '2024-03-01' AS is_open
FROM missing
GROUP BY table_name, stretch
