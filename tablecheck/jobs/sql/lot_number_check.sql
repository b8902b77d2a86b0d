WITH versions AS (
    SELECT itemnum, load_date, bool_or(lottype = 'LOT') AS by_lot
    FROM item_master WHERE load_date IS NOT NULL GROUP BY ALL
)
SELECT m.row_id, m.itemnum, m.load_date, max(v.load_date) AS item_load_date
FROM stock_moves m JOIN versions v ON v.itemnum = m.itemnum AND v.load_date <= m.load_date
WHERE coalesce(trim(m.lotnum, ' '), '') = ''
GROUP BY ALL
HAVING arg_max_null(v.by_lot, v.load_date)
