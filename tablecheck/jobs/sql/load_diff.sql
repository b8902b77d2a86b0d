WITH versions AS (
    SELECT itemnum, load_date, t::MAP(VARCHAR, VARCHAR) AS cells FROM item_master t
    WHERE itemnum IS NOT NULL AND load_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY itemnum, load_date
        ORDER BY description DESC NULLS LAST, rotating DESC NULLS LAST, lottype DESC NULLS LAST,
                 capitalized DESC NULLS LAST, msdsnum DESC NULLS LAST, outside DESC NULLS LAST) = 1
)
SELECT v.itemnum, v.load_date, column_name, p.load_date AS previous_load_date,
       p.cells[column_name] AS old_value, v.cells[column_name] AS new_value,
       CASE WHEN old_value IS NULL THEN 'FILLED' WHEN new_value IS NULL THEN 'ERASED' ELSE 'CHANGED' END AS change_type
FROM versions v JOIN versions p ON p.itemnum = v.itemnum AND p.load_date = (
         SELECT max(load_date) FROM versions e WHERE e.itemnum = v.itemnum AND e.load_date < v.load_date),
     unnest(['description', 'rotating', 'lottype', 'capitalized', 'msdsnum', 'outside']) names(column_name)
WHERE old_value IS DISTINCT FROM new_value
