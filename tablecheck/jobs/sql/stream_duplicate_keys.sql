SELECT move_id, count(*) AS row_count, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM stock_moves
WHERE move_id IS NOT NULL
GROUP BY move_id
HAVING count(*) > 1
