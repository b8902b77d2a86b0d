WITH arrivals AS (
    SELECT DISTINCT storeroom_id, loaded_at FROM stock_moves WHERE storeroom_id IS NOT NULL
)
SELECT storeroom_id, loaded_at AS last_seen_at,
       lead(loaded_at) OVER (PARTITION BY storeroom_id ORDER BY loaded_at) AS resumed_at
FROM arrivals
QUALIFY coalesce(resumed_at, max(loaded_at) OVER ()) > loaded_at + INTERVAL 6 HOUR
