WITH newest AS (
    SELECT * FROM volume_log
    WHERE table_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY table_name ORDER BY load_date DESC NULLS LAST, record_count DESC NULLS LAST) <= 7
)
SELECT table_name, count(*) AS rows_used, min(load_date) AS oldest_date, max(load_date) AS newest_date,
       sum(record_count)::DOUBLE / count(record_count) AS average_count
FROM newest
GROUP BY table_name
