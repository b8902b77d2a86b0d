-- The active checks of the configuration table.
checks AS (
    SELECT c.* REPLACE (coalesce(c.threshold, 0) AS threshold), r.rule_name AS rule_type,
           CASE WHEN r.rule_name = 'DUPLICATE_CHECK' THEN string_split(column_names, ',')
                ELSE [column_names] END AS named
    FROM check_config c JOIN rule_catalog r USING (rule_id)
    WHERE c.is_active
)
