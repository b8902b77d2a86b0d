SELECT * FROM (
    SELECT row_id,
           itemnum IS NOT NULL
               AND NOT EXISTS (FROM item_master p WHERE p.itemnum = m.itemnum) AS item_missing,
           storeroom_id IS NOT NULL
               AND NOT EXISTS (FROM storerooms p WHERE p.storeroom_id = m.storeroom_id) AS storeroom_missing,
           po_line_id IS NOT NULL
               AND NOT EXISTS (FROM purchase_lines p WHERE p.po_line_id = m.po_line_id) AS order_line_missing
    FROM stock_moves m
)
WHERE item_missing OR storeroom_missing OR order_line_missing
