-- uses: records
SELECT run_date, (SELECT count(*) FROM check_results WHERE start_time::DATE = run_date) AS rows_before,
       count(*) AS rows_after, sum(failed_record_count)::BIGINT AS failed_total,
       sum(length(failed_sample_data))::BIGINT AS sample_chars
FROM records
GROUP BY run_date
