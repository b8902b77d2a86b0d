SELECT row_id, move_id, gl_account, load_date
FROM stock_moves
WHERE NOT regexp_full_match(gl_account, '[0-9]{4}-[0-9]{3}-[0-9]{2}')
