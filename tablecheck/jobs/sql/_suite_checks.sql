-- The suite rules that run, in the shape of configured checks.
listed_types AS (
    SELECT e.entry ->> 'RULE_ID' AS rule_id, arg_max_null(e.entry ->> 'RULE_TYPE', e.i) AS listed_type
    FROM (SELECT max(body) AS body FROM suite_files WHERE file_name = 'catalog.json'),
         unnest(json_extract(body, '$[*]')) WITH ORDINALITY e(entry, i)
    GROUP BY 1
),
checks AS (
    SELECT file_name, rule_no, file_name || '#' || rule_no AS check_id, table_name, named, max_value, threshold,
           CASE WHEN is_table_rule THEN inline_type ELSE coalesce(listed_type, inline_type) END AS rule_type,
           CASE WHEN rule_type = 'MIN_LENGTH_CHECK' THEN min_length ELSE min_value END AS min_value,
           NULL::VARCHAR AS pattern, NULL::VARCHAR AS custom_sql
    FROM suite_rules LEFT JOIN listed_types USING (rule_id)
    WHERE CASE WHEN is_table_rule THEN rule_type = 'DUPLICATE_CHECK'
               ELSE rule_type IN ('NULL_CHECK', 'RANGE_CHECK', 'MIN_LENGTH_CHECK') END
)
