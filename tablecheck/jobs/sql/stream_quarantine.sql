-- uses: config_checks, findings, judged
WITH failures AS (
    SELECT row_no, list(check_id ORDER BY check_id) AS failed_check_ids
    FROM judged
    WHERE target = 'purchase_lines' AND violated
    GROUP BY row_no
)
SELECT cells['po_line_id']::BIGINT AS po_line_id, cells['ponum'] AS ponum, cells['line_no']::BIGINT AS line_no,
       cells['order_qty'] AS order_qty, load_date, failed_check_ids
FROM target_rows JOIN failures USING (row_no)
