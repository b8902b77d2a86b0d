WITH batches AS (
    SELECT * REPLACE (lower(table_name) AS table_name) FROM source_manifests
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY declared_at DESC, manifest_id DESC) = 1
),
declared AS (
    SELECT table_name, load_date, count(*) AS batch_count,
           CASE WHEN count(row_count) = count(*) THEN sum(row_count) END::BIGINT AS declared_rows,
           CASE WHEN count(quantity_total) = count(*) THEN sum(quantity_total) END AS declared_quantity,
           CASE WHEN count(amount_total) = count(*) THEN sum(amount_total) END AS declared_amount
    FROM batches WHERE table_name IN ('item_master', 'stock_moves', 'purchase_lines', 'storerooms')
    GROUP BY ALL
),
amounts (table_name, load_date, quantity, amount) AS (
    SELECT 'stock_moves', load_date, quantity::DECIMAL(38, 2), line_cost::DECIMAL(38, 2) FROM stock_moves
    UNION ALL
    SELECT 'purchase_lines', load_date,
           CASE WHEN regexp_full_match(COLUMNS(['order_qty', 'unit_price']), ' *[+-]?0*[0-9]{1,18}(\.[0-9]+)? *')
                THEN TRY_CAST(COLUMNS(['order_qty', 'unit_price']) AS DECIMAL(38, 2)) END
    FROM purchase_lines
    UNION ALL SELECT 'item_master', load_date, NULL, NULL FROM item_master
    UNION ALL SELECT 'storerooms', load_date, NULL, NULL FROM storerooms
),
loaded AS (
    SELECT table_name, load_date, count(*) AS n, sum(quantity) AS quantity, sum(amount) AS amount
    FROM amounts GROUP BY ALL
)
SELECT table_name, load_date, declared_rows, coalesce(n, 0) AS loaded_rows,
       declared_quantity, coalesce(quantity, 0) AS loaded_quantity,
       declared_amount, coalesce(amount, 0) AS loaded_amount,
       CASE WHEN batch_count IS NULL THEN 'UNDECLARED'
            WHEN loaded_rows = 0 AND declared_rows > 0 THEN 'NOT_LOADED'
            WHEN loaded_rows <> declared_rows THEN 'ROWS_DIFFER'
            WHEN loaded_quantity <> declared_quantity OR loaded_amount <> declared_amount THEN 'TOTALS_DIFFER'
            ELSE 'MATCH' END AS status
FROM declared FULL JOIN loaded USING (table_name, load_date)
WHERE load_date IS NOT NULL
