WITH days AS (
    SELECT load_date, count(*) AS row_count, count(*) FILTER (loaded_at::DATE > load_date) AS late_rows,
           list_sort(list((epoch_us(loaded_at) - epoch_us(moved_at)) // 1000000) FILTER (moved_at <= loaded_at))
               AS delays
    FROM stock_moves
    WHERE load_date IS NOT NULL
    GROUP BY load_date
)
SELECT load_date, row_count, late_rows, delays[(len(delays) + 1) // 2] AS median_delay_sec,
       delays[(95 * len(delays) + 99) // 100] AS p95_delay_sec, delays[-1] AS max_delay_sec
FROM days
