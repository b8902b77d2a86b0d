-- uses: config_checks, findings, judged
SELECT row_id, m.move_id, m.load_date, list(check_id ORDER BY check_id) AS failed_check_ids,
       bool_or(c.severity IS NOT DISTINCT FROM 'HIGH') AS has_high
FROM judged JOIN checks c USING (check_id) JOIN stock_moves m USING (row_id)
WHERE violated
GROUP BY ALL
