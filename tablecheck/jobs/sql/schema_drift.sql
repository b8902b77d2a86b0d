-- uses: config_checks
WITH latest AS (
    SELECT lower(table_name) AS table_name, load_date, delivered_columns FROM load_schemas s
    WHERE s.table_name IS NOT NULL AND load_date IS NOT NULL AND delivered_columns IS NOT NULL
    QUALIFY schema_id = max(schema_id) OVER (PARTITION BY lower(s.table_name), load_date)
),
steps AS (
    SELECT table_name, load_date, lag(load_date) OVER (PARTITION BY table_name ORDER BY load_date) AS previous_load_date
    FROM latest QUALIFY previous_load_date IS NOT NULL
),
delivered AS MATERIALIZED (
    SELECT table_name, load_date AS day, lower(trim(entry.column_name, ' ')) AS column_name,
           arg_min(lower(trim(entry.data_type, ' ')), place) AS data_type
    FROM (SELECT *, unnest(delivered_columns) AS entry, generate_subscripts(delivered_columns, 1) AS place FROM latest)
    WHERE entry.column_name IS NOT NULL AND entry.data_type IS NOT NULL
    GROUP BY ALL
),
changes AS (
    FROM (SELECT steps.*, column_name, data_type AS old_type
          FROM steps JOIN delivered USING (table_name) WHERE day = previous_load_date)
    FULL JOIN (SELECT steps.*, column_name, data_type AS new_type
               FROM steps JOIN delivered USING (table_name) WHERE day = load_date)
    USING (table_name, load_date, previous_load_date, column_name)
    WHERE old_type IS DISTINCT FROM new_type
),
guards AS MATERIALIZED (
    SELECT check_id, lower(table_name) AS target, [lower(trim(name, ' ')) FOR name IN named] AS names,
           CASE WHEN rule_type IN ('RANGE_CHECK', 'POSITIVE_CHECK') THEN '^(date$|timestamp)'
                WHEN rule_type = 'NOT_FUTURE_DATE_CHECK' THEN '^((tinyint|smallint|int|bigint|float|double)$|decimal)'
                ELSE 'x^' END AS refused
    FROM checks
    WHERE rule_type IN ('NULL_CHECK', 'POSITIVE_CHECK', 'NOT_FUTURE_DATE_CHECK', 'EMPTY_STRING_CHECK')
       OR rule_type = 'DUPLICATE_CHECK'
       OR rule_type IN ('RANGE_CHECK', 'MIN_LENGTH_CHECK', 'EXACT_LENGTH_CHECK') AND min_value IS NOT NULL
       OR rule_type IN ('RANGE_CHECK', 'MAX_LENGTH_CHECK') AND max_value IS NOT NULL
       OR rule_type = 'REGEX_CHECK' AND try(regexp_full_match('', pattern)) IS NOT NULL
),
before AS (
    SELECT table_name, day AS previous_load_date, list(column_name) AS present FROM delivered GROUP BY ALL
)
SELECT table_name, load_date, column_name, previous_load_date,
       CASE WHEN old_type IS NULL THEN 'ADDED' WHEN new_type IS NULL THEN 'DROPPED' ELSE 'RETYPED' END AS change_type,
       old_type, new_type,
       coalesce((
           SELECT list(check_id ORDER BY check_id) FROM guards
           WHERE target = table_name AND list_contains(names, column_name) AND list_has_all(present, names)
             AND NOT regexp_matches(old_type, refused) AND coalesce(regexp_matches(new_type, refused), true)
       ), []) AS broken_check_ids
FROM changes LEFT JOIN before USING (table_name, previous_load_date)
