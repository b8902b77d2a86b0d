-- uses: records
WITH series AS (
    SELECT source_location, rule_id, column_name,
           list_sort(list(failure_percentage) FILTER (run_date < DATE '2024-02-20')) AS training,
           coalesce(list(failure_percentage) FILTER (run_date >= DATE '2024-02-20'), []) AS testing,
           count(*) FILTER (run_date >= DATE '2024-02-20' AND rule_status = 'FAIL') AS recorded_fails
    FROM records
    WHERE rule_status IN ('PASS', 'FAIL')
    GROUP BY source_location, rule_id, column_name
),
learned AS (
    SELECT *, training[(9 * len(training) + 9) // 10] AS learned_threshold FROM series WHERE len(training) >= 10
)
SELECT source_location, rule_id, column_name, len(training) AS train_runs, learned_threshold,
       len(testing) AS test_runs, len(list_filter(testing, lambda run: run > learned_threshold)) AS test_alerts,
       recorded_fails
FROM learned
