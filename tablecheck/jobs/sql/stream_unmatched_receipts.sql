SELECT row_id, move_id, po_line_id, load_date
FROM stock_moves m
WHERE move_type = 'RECEIPT' AND po_line_id IS NOT NULL AND load_date IS NOT NULL
  AND NOT EXISTS (
      FROM purchase_lines p
      WHERE p.po_line_id = m.po_line_id AND p.load_date BETWEEN m.load_date - 14 AND m.load_date)
