-- uses: config_checks, findings, judged
WITH verdicts AS (
    SELECT check_id, threshold, violated, m.load_date, m.loaded_at::DATE > m.load_date AS late
    FROM judged JOIN stock_moves m USING (row_id)
)
SELECT check_id, load_date,
       count(*) FILTER (NOT late) AS on_time_total, count(*) FILTER (violated AND NOT late) AS on_time_failed,
       CASE WHEN on_time_total = 0 THEN 'SKIPPED' WHEN on_time_failed / on_time_total > threshold THEN 'FAIL'
            ELSE 'PASS' END AS on_time_status,
       count(*) AS final_total, count(*) FILTER (violated) AS final_failed,
       CASE WHEN final_failed / final_total > threshold THEN 'FAIL' ELSE 'PASS' END AS final_status,
       on_time_status <> final_status AS verdict_changed
FROM verdicts
GROUP BY check_id, load_date, threshold
HAVING bool_or(late)
