-- uses: config_checks, findings, judged
WITH nulls AS (
    SELECT target, column_name, count(row_no) FILTER (cells[column_name] IS NULL) AS null_rows
    FROM target_columns LEFT JOIN target_rows USING (target)
    GROUP BY ALL
),
guards AS (
    SELECT target, unnest(list_distinct(names)) AS column_name, rule_type
    FROM findings WHERE finding = 'OK' AND rule_type <> 'CUSTOM_SQL'
)
SELECT target AS table_name, column_name, count(rule_type) AS check_count,
       coalesce(string_agg(DISTINCT rule_type, ',' ORDER BY rule_type), '') AS rule_types, null_rows
FROM nulls LEFT JOIN guards USING (target, column_name)
GROUP BY target, column_name, null_rows
