-- uses: suite_rules
WITH rules AS (
    SELECT file_name, rule_no, rule_id, coalesce(min_length, min_value) AS min_value, max_value, threshold,
           upper(replace(table_name, ' ', '')) AS table_name,
           upper(replace(list_aggregate(named, 'string_agg', ','), ' ', '')) AS column_names
    FROM suite_rules
),
winners AS (
    SELECT * FROM rules
    QUALIFY row_number() OVER (
        PARTITION BY table_name, column_names, rule_id ORDER BY file_name DESC, rule_no DESC) = 1
),
config AS (
    SELECT * REPLACE (
        upper(replace(table_name, ' ', '')) AS table_name, upper(replace(column_names, ' ', '')) AS column_names)
    FROM check_config
)
SELECT c.check_id AS old_check_id, coalesce(c.table_name, w.table_name) AS table_name,
       coalesce(c.rule_id, w.rule_id) AS rule_id, coalesce(c.column_names, w.column_names) AS column_names,
       CASE WHEN w.rule_no IS NULL THEN c.min_value ELSE w.min_value END AS min_value,
       CASE WHEN w.rule_no IS NULL THEN c.max_value ELSE w.max_value END AS max_value,
       CASE WHEN w.rule_no IS NULL THEN c.threshold ELSE w.threshold END AS threshold,
       CASE WHEN w.rule_no IS NULL THEN 'KEPT' WHEN c.check_id IS NULL THEN 'INSERTED' ELSE 'UPDATED' END
           AS change_type
FROM config c FULL JOIN winners w
  ON c.table_name IS NOT DISTINCT FROM w.table_name
 AND c.column_names IS NOT DISTINCT FROM w.column_names
 AND c.rule_id IS NOT DISTINCT FROM w.rule_id
