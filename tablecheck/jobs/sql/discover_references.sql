-- uses: config_checks, findings, judged
WITH counted AS MATERIALIZED (
    SELECT target, column_name, column_type, cells[column_name] AS value, count(*) AS n
    FROM target_columns JOIN target_rows USING (target)
    WHERE column_type IN ('VARCHAR', 'BIGINT') AND value IS NOT NULL
    GROUP BY ALL
),
sized AS (
    SELECT *, sum(n) OVER own::BIGINT AS all_rows, count(*) OVER own AS all_values
    FROM counted WINDOW own AS (PARTITION BY target, column_name)
)
SELECT c.target AS child_table, c.column_name AS child_column, p.target AS parent_table, p.column_name AS parent_column,
       c.all_rows AS child_rows, sum(c.n)::BIGINT AS matched_rows, c.all_values AS child_values,
       p.all_values AS parent_values, count(*) AS shared_values
FROM sized c JOIN sized p USING (column_type, value)
WHERE (c.target, c.column_name) <> (p.target, p.column_name)
GROUP BY ALL
HAVING 10 * matched_rows >= 9 * child_rows
