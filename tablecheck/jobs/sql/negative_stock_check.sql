-- uses: current_moves
WITH changes AS (
    SELECT move_id, itemnum, moved_at, CASE WHEN move_type = 'ISSUE' THEN -quantity ELSE quantity END AS change
    FROM current_moves
    WHERE itemnum IS NOT NULL AND quantity IS NOT NULL AND moved_at IS NOT NULL
      AND move_type IN ('ISSUE', 'OPENING', 'RECEIPT', 'RETURN', 'ADJUST')
),
balances AS (
    SELECT *, (sum(change) OVER (PARTITION BY itemnum ORDER BY moved_at, move_id))::BIGINT AS balance_after
    FROM changes
)
SELECT move_id, itemnum, moved_at, balance_after - change AS balance_before, balance_after
FROM balances
WHERE balance_before >= 0 AND balance_after < 0
