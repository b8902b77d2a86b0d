-- Each move as last delivered.
current_moves AS (
    SELECT * FROM stock_moves
    WHERE move_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY move_id ORDER BY loaded_at DESC, row_id DESC) = 1
)
