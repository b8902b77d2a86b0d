-- One count per monitored table and day.
daily_counts AS (
    SELECT table_name, load_date, max(record_count) AS record_count
    FROM volume_log
    WHERE table_name IS NOT NULL AND load_date IS NOT NULL AND record_count IS NOT NULL
    GROUP BY ALL
)
