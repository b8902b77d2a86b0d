WITH counted AS (
    SELECT s.site, m.load_date + age AS load_date, age
    FROM stock_moves m LEFT JOIN storerooms s USING (storeroom_id), unnest([0, 1]) a(age)
)
SELECT site, load_date, count(*) FILTER (age = 1) AS yesterday_count, count(*) FILTER (age = 0) AS today_count,
       CASE WHEN yesterday_count > 0 THEN (yesterday_count - today_count) / yesterday_count ELSE 0 END
           AS drop_fraction
FROM counted
WHERE load_date <= (SELECT max(load_date) FROM stock_moves)
GROUP BY site, load_date
