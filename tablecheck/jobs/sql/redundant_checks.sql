-- uses: config_checks, findings, judged
WITH violations AS (
    SELECT check_id, row_id, count(*) OVER (PARTITION BY row_id) AS finders
    FROM judged
    WHERE target = 'stock_moves' AND violated
),
found AS (
    SELECT check_id, list(row_id) AS row_ids, count(*) FILTER (finders = 1) AS sole_failed_count
    FROM violations
    GROUP BY check_id
)
SELECT check_id, len(row_ids) AS failed_record_count, sole_failed_count,
       (SELECT coalesce(list(o.check_id ORDER BY o.check_id), [])
        FROM found o
        WHERE o.check_id <> f.check_id AND list_has_all(o.row_ids, f.row_ids)) AS covered_by
FROM found f
