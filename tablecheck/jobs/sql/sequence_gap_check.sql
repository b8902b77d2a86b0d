WITH neighbours AS (
    SELECT move_id, lead(move_id) OVER (ORDER BY move_id) AS next_id
    FROM (SELECT DISTINCT move_id FROM stock_moves WHERE move_id IS NOT NULL)
)
SELECT move_id + 1 AS first_missing, next_id - 1 AS last_missing, next_id - move_id - 1 AS missing_count
FROM neighbours
WHERE next_id - move_id > 1
