-- uses: current_moves
WITH RECURSIVE quarantined AS (
    SELECT move_id, move_id AS cause_move_id, 0 AS depth FROM current_moves WHERE coalesce(quantity, 0) <= 0
    UNION ALL
    SELECT m.move_id, q.cause_move_id, q.depth + 1
    FROM quarantined q JOIN current_moves m ON m.ref_move_id = q.move_id
    WHERE m.quantity > 0
)
SELECT * FROM quarantined
