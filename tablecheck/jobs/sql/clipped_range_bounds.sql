WITH RECURSIVE steps AS (
    SELECT currency, count(*) AS value_count, list(unit_cost ORDER BY unit_cost) AS kept
    FROM stock_moves
    WHERE currency IS NOT NULL AND isfinite(unit_cost)
    GROUP BY currency
    HAVING count(*) >= 30
    UNION ALL
    SELECT currency, value_count, list_filter(kept, lambda cost: abs(cost - mean) <= reach)
    FROM (SELECT *, list_avg(kept) AS mean, 4 * list_stddev_pop(kept) AS reach FROM steps)
    WHERE reach > 0 AND greatest(list_max(kept) - mean, mean - list_min(kept)) > reach
)
SELECT currency, value_count, len(kept) AS kept_count, list_min(kept) AS min_value, list_max(kept) AS max_value
FROM steps
QUALIFY row_number() OVER (PARTITION BY currency ORDER BY len(kept)) = 1
