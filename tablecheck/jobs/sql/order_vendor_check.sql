WITH lines AS (
    SELECT * FROM purchase_lines WHERE trim(ponum, ' ') <> '' AND vendor_code IS NOT NULL
),
majorities AS (
    SELECT ponum, vendor_code AS usual_vendor, count(*) AS usual_rows,
           (sum(count(*)) OVER (PARTITION BY ponum))::BIGINT AS key_rows
    FROM lines
    GROUP BY ponum, vendor_code
    QUALIFY 2 * usual_rows > key_rows
)
SELECT po_line_id, ponum, line_no, load_date, vendor_code, usual_vendor, usual_rows, key_rows
FROM lines JOIN majorities USING (ponum)
WHERE vendor_code <> usual_vendor
