-- uses: target_days
SELECT table_name,
       count(*) FILTER (load_date = DATE '2024-02-29') AS yesterday_count,
       count(*) FILTER (load_date = DATE '2024-03-01') AS today_count,
       CASE WHEN yesterday_count > 0 THEN (yesterday_count - today_count) / yesterday_count ELSE 0 END
           AS drop_fraction
FROM (VALUES ('item_master'), ('stock_moves'), ('purchase_lines'), ('storerooms')) t(table_name)
LEFT JOIN target_days USING (table_name)
GROUP BY table_name
