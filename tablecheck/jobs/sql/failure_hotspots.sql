-- uses: config_checks, findings, judged
WITH verdicts AS (
    SELECT check_id, violated, m.load_date, storeroom_id, move_type,
           count(*) OVER whole AS all_rows, count(*) FILTER (violated) OVER whole AS all_failed
    FROM judged JOIN stock_moves m USING (row_id)
    WINDOW whole AS (PARTITION BY check_id)
),
segments AS (
    SELECT check_id, load_date, storeroom_id, move_type, all_rows,
           count(*) AS segment_rows, count(*) FILTER (violated) AS segment_failed,
           segment_failed::HUGEINT * all_rows - segment_rows::HUGEINT * all_failed AS scaled
    FROM verdicts
    GROUP BY check_id, all_rows, all_failed, CUBE (load_date, storeroom_id, move_type)
    HAVING grouping(load_date, storeroom_id, move_type) NOT IN (0, 7)
       AND (grouping(load_date) = 1 OR load_date IS NOT NULL)
       AND (grouping(storeroom_id) = 1 OR storeroom_id IS NOT NULL)
       AND (grouping(move_type) = 1 OR move_type IS NOT NULL)
)
SELECT check_id,
       row_number() OVER (
           PARTITION BY check_id
           ORDER BY scaled DESC, load_date NULLS FIRST, storeroom_id NULLS FIRST, move_type NULLS FIRST)::INT AS place,
       load_date, storeroom_id, move_type, segment_rows, segment_failed, scaled::DOUBLE / all_rows AS excess_failed
FROM segments
WHERE scaled > 0
QUALIFY place <= 3
