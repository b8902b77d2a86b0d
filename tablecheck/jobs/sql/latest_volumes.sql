SELECT *, row_number() OVER (
           PARTITION BY table_name ORDER BY load_date DESC NULLS LAST, record_count DESC NULLS LAST)::INT AS place
FROM volume_log
WHERE table_name IS NOT NULL
QUALIFY place <= 7
