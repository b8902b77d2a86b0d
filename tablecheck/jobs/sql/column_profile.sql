-- uses: config_checks, findings, judged
WITH all_cells AS (
    SELECT target, column_name, row_no, cells[column_name] AS cell, column_type = 'VARCHAR' AS is_text,
           CASE WHEN column_type NOT IN ('VARCHAR', 'DATE', 'TIMESTAMP') THEN TRY_CAST(cell AS DOUBLE) END AS number
    FROM target_columns LEFT JOIN target_rows USING (target)
)
SELECT target AS table_name, column_name, count(row_no) AS row_count, count(row_no) - count(cell) AS null_count,
       count(DISTINCT CASE WHEN number = 0 THEN '0' ELSE cell END) AS distinct_count,
       CASE WHEN is_text THEN count(*) FILTER (trim(cell, ' ') = '') END AS blank_count,
       CASE WHEN is_text THEN min(length(cell))::INT END AS min_length,
       CASE WHEN is_text THEN max(length(cell))::INT END AS max_length,
       min(number) FILTER (isfinite(number)) AS min_number, max(number) FILTER (isfinite(number)) AS max_number
FROM all_cells
GROUP BY target, column_name, is_text
