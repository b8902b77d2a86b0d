-- uses: config_checks, findings, judged
WITH invalid AS (
    SELECT row_id FROM judged JOIN checks c USING (check_id) WHERE violated AND c.severity = 'HIGH'
)
SELECT move_id, row_id, itemnum, quantity, unit_cost, loaded_at, load_date
FROM stock_moves ANTI JOIN invalid USING (row_id)
WHERE move_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY move_id ORDER BY loaded_at DESC, row_id DESC) = 1
