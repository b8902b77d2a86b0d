WITH counted AS (
    SELECT s.site, date_trunc('hour', m.loaded_at) + age * INTERVAL 24 HOUR AS hour_start, age
    FROM stock_moves m LEFT JOIN storerooms s USING (storeroom_id), unnest([0, 1]) a(age)
)
SELECT site, hour_start, count(*) FILTER (age = 0) AS row_count, count(*) FILTER (age = 1) AS yesterday_count,
       CASE WHEN yesterday_count > 0 THEN (yesterday_count - row_count) / yesterday_count ELSE 0 END
           AS drop_fraction
FROM counted
WHERE hour_start <= (SELECT max(loaded_at) FROM stock_moves)
GROUP BY site, hour_start
