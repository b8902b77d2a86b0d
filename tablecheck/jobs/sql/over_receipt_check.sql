-- uses: current_moves
WITH ordered AS (
    SELECT po_line_id, TRY_CAST(order_qty AS DOUBLE) AS ordered_qty
    FROM purchase_lines
    WHERE regexp_full_match(trim(order_qty, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
    QUALIFY row_number() OVER (PARTITION BY po_line_id ORDER BY load_date DESC NULLS LAST, ordered_qty DESC) = 1
)
SELECT po_line_id, ordered_qty, count(*) AS receipt_count, sum(quantity)::BIGINT AS received_qty
FROM ordered JOIN current_moves USING (po_line_id)
WHERE move_type = 'RECEIPT' AND quantity IS NOT NULL
GROUP BY po_line_id, ordered_qty
HAVING received_qty > ordered_qty
