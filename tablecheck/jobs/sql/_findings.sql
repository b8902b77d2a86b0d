-- Each check with its target, its columns and its first defect. Custom SQL text is not examined.
target_columns AS (
    SELECT 'item_master' AS target, column_name, column_type FROM (DESCRIBE item_master)
    UNION ALL SELECT 'stock_moves', column_name, column_type FROM (DESCRIBE stock_moves)
    UNION ALL SELECT 'purchase_lines', column_name, column_type FROM (DESCRIBE purchase_lines)
    UNION ALL SELECT 'storerooms', column_name, column_type FROM (DESCRIBE storerooms)
),
findings AS MATERIALIZED (
    SELECT c.*, s.target, s.types,
           list_transform(named, lambda name: lower(trim(name, ' '))) AS names,
           s.types[names[1]] AS column_type,
           CASE
               WHEN rule_type NOT IN (
                   'NULL_CHECK', 'RANGE_CHECK', 'POSITIVE_CHECK', 'NOT_FUTURE_DATE_CHECK', 'MIN_LENGTH_CHECK',
                   'MAX_LENGTH_CHECK', 'EXACT_LENGTH_CHECK', 'EMPTY_STRING_CHECK', 'REGEX_CHECK',
                   'DUPLICATE_CHECK', 'CUSTOM_SQL') THEN 'UNSUPPORTED_TYPE'
               WHEN s.target IS NULL THEN 'MISSING_TABLE'
               WHEN rule_type <> 'CUSTOM_SQL' AND NOT coalesce(
                   len(names) > 0 AND list_count(names) = len(names) AND list_has_all(map_keys(s.types), names),
                   false) THEN 'MISSING_COLUMN'
               WHEN rule_type = 'RANGE_CHECK' AND min_value IS NULL AND max_value IS NULL
                   OR rule_type IN ('MIN_LENGTH_CHECK', 'EXACT_LENGTH_CHECK') AND min_value IS NULL
                   OR rule_type = 'MAX_LENGTH_CHECK' AND max_value IS NULL
                   OR rule_type = 'REGEX_CHECK' AND pattern IS NULL
                   OR rule_type = 'CUSTOM_SQL' AND custom_sql IS NULL THEN 'MISSING_PARAMETER'
               WHEN rule_type IN ('RANGE_CHECK', 'POSITIVE_CHECK') AND column_type IN ('DATE', 'TIMESTAMP')
                   OR rule_type = 'NOT_FUTURE_DATE_CHECK' AND column_type NOT IN ('DATE', 'TIMESTAMP', 'VARCHAR')
                   THEN 'WRONG_COLUMN_TYPE'
               WHEN rule_type = 'REGEX_CHECK' AND try(regexp_full_match('', pattern)) IS NULL THEN 'BAD_PATTERN'
               ELSE 'OK'
           END AS finding
    FROM checks c
    LEFT JOIN (
        SELECT target, map(list(column_name), list(column_type)) AS types FROM target_columns GROUP BY target
    ) s ON s.target = lower(c.table_name)
)
