SELECT row_id, move_id, moved_at, load_date FROM stock_moves WHERE moved_at::DATE > DATE '2024-03-05'
