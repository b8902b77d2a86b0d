-- The load day of every row of every target.
target_days AS (
    SELECT 'item_master' AS table_name, load_date FROM item_master
    UNION ALL SELECT 'stock_moves', load_date FROM stock_moves
    UNION ALL SELECT 'purchase_lines', load_date FROM purchase_lines
    UNION ALL SELECT 'storerooms', load_date FROM storerooms
)
