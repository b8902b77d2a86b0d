WITH spellings AS (
    SELECT itemnum, upper(regexp_replace(itemnum, '[^A-Za-z0-9]', '', 'g')) AS normal_key, count(*) AS n
    FROM (
        SELECT itemnum FROM item_master
        UNION ALL SELECT itemnum FROM stock_moves
        UNION ALL SELECT itemnum FROM purchase_lines
    )
    GROUP BY itemnum
)
SELECT normal_key, count(*) AS spelling_count, sum(n)::BIGINT AS row_count,
       first(itemnum ORDER BY n DESC, itemnum) AS usual_spelling, (sum(n) - max(n))::BIGINT AS variant_rows
FROM spellings
WHERE normal_key <> ''
GROUP BY normal_key
HAVING count(*) > 1
