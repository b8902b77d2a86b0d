WITH shaped AS (
    SELECT column_name, value,
           regexp_replace(regexp_replace(regexp_replace(
               value, '[A-Z]', 'A', 'g'), '[a-z]', 'a', 'g'), '[0-9]', '9', 'g') AS shape
    FROM (SELECT itemnum, currency, gl_account, lotnum FROM stock_moves)
    UNPIVOT (value FOR column_name IN (itemnum, currency, gl_account, lotnum))
)
SELECT column_name, shape, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share, min(value) AS example
FROM shaped
GROUP BY column_name, shape
