-- Each bit of left_out stands for a column that is not in the set.
WITH whole_rows AS (
    SELECT DISTINCT * FROM purchase_lines
),
qualifying AS (
    SELECT left_out, count(*) AS distinct_count, (SELECT count(*) FROM whole_rows) AS row_count
    FROM (
        SELECT grouping(po_line_id, ponum, line_no, itemnum, vendor_code, load_date) AS left_out
        FROM whole_rows
        GROUP BY CUBE (po_line_id, ponum, line_no, itemnum, vendor_code, load_date)
    )
    WHERE left_out < 63
    GROUP BY left_out
    HAVING 10 * count(*) >= 9 * (SELECT count(*) FROM whole_rows)
)
SELECT array_to_string(list_filter(
           ['po_line_id', 'ponum', 'line_no', 'itemnum', 'vendor_code', 'load_date'],
           lambda name, i: (left_out >> (6 - i)) & 1 = 0), ',') AS key_columns,
       distinct_count, row_count
FROM qualifying q
WHERE NOT EXISTS (FROM qualifying s WHERE s.left_out <> q.left_out AND s.left_out & q.left_out = q.left_out)
