-- Each audit record once.
records AS (
    SELECT DISTINCT ON (query_id) *, start_time::DATE AS run_date FROM check_results
)
