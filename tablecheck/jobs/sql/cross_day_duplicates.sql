SELECT row_id, move_id, load_date, min(load_date) OVER (PARTITION BY move_id) AS first_load_date,
       (load_date - first_load_date)::INT AS days_since_first
FROM stock_moves
WHERE move_id IS NOT NULL AND load_date IS NOT NULL
QUALIFY load_date > first_load_date
