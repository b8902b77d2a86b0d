-- uses: config_checks, target_days
WITH loads AS (
    SELECT table_name, load_date, count(*) AS n FROM target_days GROUP BY ALL
),
counted AS (
    SELECT t.table_name, moment::DATE AS run_date,
           t.table_name IN ('item_master', 'stock_moves', 'purchase_lines', 'storerooms') AS is_there,
           coalesce(max(n) FILTER (load_date = moment), 0) AS today,
           coalesce(max(n) FILTER (load_date + 1 = moment), 0) AS yesterday,
           list_avg((list(n ORDER BY load_date DESC) FILTER (load_date < moment))[:7]) AS baseline
    FROM (SELECT DISTINCT lower(table_name) AS table_name FROM checks WHERE table_name IS NOT NULL) t
    CROSS JOIN generate_series(DATE '2024-02-05', DATE '2024-03-05', INTERVAL 1 DAY) calendar(moment)
    LEFT JOIN loads ON loads.table_name = t.table_name
    GROUP BY t.table_name, moment
)
SELECT table_name, run_date, if(is_there, today, NULL) AS today_count, if(is_there, yesterday, NULL) AS yesterday_count,
       baseline, if(is_there, coalesce((yesterday - today) / nullif(yesterday, 0), 0), NULL) AS day_drop,
       if(is_there, coalesce((baseline - today) / baseline, 0), NULL) AS baseline_drop,
       CASE WHEN NOT is_there THEN 'ERROR' WHEN today = 0 THEN 'NO_LOAD'
            WHEN day_drop > 0.5 OR baseline_drop > 0.5 THEN 'FAIL' ELSE 'PASS' END AS status
FROM counted
