SELECT row_id, move_id, itemnum, storeroom_id, moved_at, load_date
FROM stock_moves
WHERE itemnum IS NOT NULL AND storeroom_id IS NOT NULL AND moved_at IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY itemnum, storeroom_id, moved_at) > 1
