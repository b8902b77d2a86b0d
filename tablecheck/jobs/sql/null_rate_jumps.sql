-- uses: config_checks, findings, judged
WITH days AS (
    SELECT target AS table_name, column_name, load_date, count(*) AS row_count,
           count(*) FILTER (cells[column_name] IS NULL) AS null_rows
    FROM target_columns JOIN target_rows USING (target)
    GROUP BY ALL
)
SELECT d.*, d.null_rows / d.row_count AS null_fraction,
       sum(b.null_rows) / sum(b.row_count) AS baseline_fraction
FROM days d JOIN days b USING (table_name, column_name)
WHERE d.load_date - b.load_date BETWEEN 1 AND 7 AND d.null_rows >= 10
GROUP BY ALL
HAVING null_fraction > 2 * baseline_fraction
