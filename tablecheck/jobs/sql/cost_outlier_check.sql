WITH used AS (
    SELECT row_id, itemnum, unit_cost FROM stock_moves WHERE isfinite(unit_cost) AND unit_cost > 0
),
medians AS (
    SELECT itemnum, list(unit_cost ORDER BY unit_cost)[(count(*) + 1) // 2] AS median_cost
    FROM used GROUP BY itemnum HAVING count(*) >= 5
)
SELECT row_id, itemnum, unit_cost, median_cost
FROM used JOIN medians USING (itemnum)
WHERE unit_cost > 4 * median_cost OR unit_cost < median_cost / 4
