-- uses: current_moves
-- Chains are followed backwards from their ends, so a move that is never reached is circular.
WITH RECURSIVE ended AS (
    SELECT m.move_id, CASE WHEN p.move_id IS NULL THEN 'DANGLING' ELSE 'ROOTED' END AS outcome,
           m.ref_move_id AS end_move_id, 1 AS depth
    FROM current_moves m LEFT JOIN current_moves p ON p.move_id = m.ref_move_id
    WHERE m.ref_move_id IS NOT NULL AND p.ref_move_id IS NULL
    UNION ALL
    SELECT m.move_id, e.outcome, e.end_move_id, e.depth + 1
    FROM ended e JOIN current_moves m ON m.ref_move_id = e.move_id
)
SELECT move_id, coalesce(outcome, 'CIRCULAR') AS outcome, end_move_id, depth
FROM current_moves LEFT JOIN ended USING (move_id)
WHERE ref_move_id IS NOT NULL
