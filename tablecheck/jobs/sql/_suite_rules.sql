-- One row per rule of every parsable suite file, numbered within its file.
suites AS MATERIALIZED (
    SELECT file_name, body FROM suite_files WHERE file_name <> 'catalog.json' AND json_valid(body)
),
placed_rules AS (
    SELECT file_name, body, false AS is_table_rule, c.i AS i, r.j AS j, r.rule, [c.entry ->> 'column'] AS named
    FROM suites,
         unnest(json_extract(body, '$.columns[*]')) WITH ORDINALITY c(entry, i),
         unnest(json_extract(c.entry, '$.rules[*]')) WITH ORDINALITY r(rule, j)
    UNION ALL
    SELECT file_name, body, true, 0, r.j, r.rule, json_extract_string(r.rule, '$.columns[*]')
    FROM suites, unnest(json_extract(body, '$.table_rules[*]')) WITH ORDINALITY r(rule, j)
),
suite_rules AS MATERIALIZED (
    SELECT file_name, is_table_rule, named,
           row_number() OVER (PARTITION BY file_name ORDER BY is_table_rule, i, j)::INT AS rule_no,
           body ->> 'table' AS table_name, rule ->> 'rule_id' AS rule_id, rule ->> 'rule' AS inline_type,
           TRY_CAST(rule ->> 'min_value' AS DOUBLE) AS min_value,
           TRY_CAST(rule ->> 'max_value' AS DOUBLE) AS max_value,
           TRY_CAST(rule ->> 'min_length' AS DOUBLE) AS min_length,
           coalesce(TRY_CAST(coalesce(rule ->> 'threshold', '0') AS DOUBLE), 'NaN') AS threshold
    FROM placed_rules
)
