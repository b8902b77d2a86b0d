-- Every row of every target as text cells, and each row judged by each of its target's row checks.
target_rows AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, *
    FROM (
        SELECT 'item_master' AS target, load_date, t::MAP(VARCHAR, VARCHAR) AS cells FROM item_master t
        UNION ALL SELECT 'stock_moves', load_date, t::MAP(VARCHAR, VARCHAR) FROM stock_moves t
        UNION ALL SELECT 'purchase_lines', load_date, t::MAP(VARCHAR, VARCHAR) FROM purchase_lines t
        UNION ALL SELECT 'storerooms', load_date, t::MAP(VARCHAR, VARCHAR) FROM storerooms t
    )
),
row_checks AS (
    SELECT * FROM findings WHERE finding = 'OK' AND rule_type NOT IN ('DUPLICATE_CHECK', 'CUSTOM_SQL')
),
checked_cells AS (
    SELECT c.*, r.row_no, r.load_date, r.cells['row_id']::BIGINT AS row_id, r.cells[names[1]] AS cell,
           CASE WHEN column_type <> 'VARCHAR' OR regexp_full_match(cell, ' *[+-]?[0-9]+(\.[0-9]+)? *')
                THEN TRY_CAST(cell AS DOUBLE) END AS number,
           CASE WHEN column_type <> 'VARCHAR' OR regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(cell AS DATE) END AS day
    FROM row_checks c JOIN target_rows r USING (target)
),
judged AS (
    SELECT check_id, target, threshold, row_no, row_id, load_date,
           CASE
               WHEN rule_type = 'NULL_CHECK' THEN cell IS NULL
               WHEN cell IS NULL THEN false
               WHEN rule_type = 'RANGE_CHECK'
                   THEN number IS NULL OR coalesce(number < min_value OR number > max_value, false)
               WHEN rule_type = 'POSITIVE_CHECK' THEN number IS NULL OR number <= 0
               WHEN rule_type = 'NOT_FUTURE_DATE_CHECK'
                   THEN load_date IS NOT NULL AND (day IS NULL OR day > load_date)
               WHEN rule_type = 'MIN_LENGTH_CHECK' THEN length(cell) < min_value
               WHEN rule_type = 'MAX_LENGTH_CHECK' THEN length(cell) > max_value
               WHEN rule_type = 'EXACT_LENGTH_CHECK' THEN length(cell) <> min_value
               WHEN rule_type = 'EMPTY_STRING_CHECK' THEN trim(cell, ' ') = ''
               WHEN rule_type = 'REGEX_CHECK' THEN NOT regexp_full_match(cell, pattern)
           END AS violated
    FROM checked_cells
),
checked_keys AS (
    SELECT c.check_id, c.threshold, r.load_date,
           list_transform(names, lambda name:
               CASE WHEN types[name] = 'DOUBLE' AND r.cells[name] = '-0.0' THEN '0.0' ELSE r.cells[name] END) AS key
    FROM findings c JOIN target_rows r USING (target)
    WHERE finding = 'OK' AND rule_type = 'DUPLICATE_CHECK'
)
