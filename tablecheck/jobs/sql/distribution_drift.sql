WITH cells AS (
    FROM (SELECT load_date, move_type, currency, storeroom_id::VARCHAR AS storeroom_id FROM stock_moves)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (move_type, currency, storeroom_id))
),
sides AS (
    SELECT column_name, d.load_date, value,
           count(*) FILTER (c.load_date = d.load_date) AS in_day,
           count(*) FILTER (c.load_date < d.load_date) AS in_baseline
    FROM (SELECT DISTINCT load_date FROM stock_moves) d
    JOIN cells c ON c.load_date BETWEEN d.load_date - 7 AND d.load_date
    GROUP BY ALL
),
sized AS (
    SELECT *, (sum(in_day) OVER whole)::BIGINT AS day_rows, (sum(in_baseline) OVER whole)::BIGINT AS baseline_rows
    FROM sides
    WINDOW whole AS (PARTITION BY column_name, load_date)
)
SELECT column_name, load_date, day_rows, baseline_rows,
       sum(abs(in_day * baseline_rows - in_baseline * day_rows))::DOUBLE / (day_rows * baseline_rows) / 2 AS distance
FROM sized
WHERE baseline_rows > 0
GROUP BY column_name, load_date, day_rows, baseline_rows
