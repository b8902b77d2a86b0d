-- uses: config_checks, findings, judged
SELECT check_id, CASE grouping(site, m.storeroom_id) WHEN 0 THEN 'STOREROOM' WHEN 1 THEN 'SITE' ELSE 'ALL' END AS scope,
       site, m.storeroom_id, count(*) AS total_record_count, count(*) FILTER (violated) AS failed_record_count,
       failed_record_count / total_record_count AS failure_percentage
FROM judged JOIN stock_moves m USING (row_id) LEFT JOIN storerooms s ON s.storeroom_id = m.storeroom_id
GROUP BY check_id, ROLLUP (site, m.storeroom_id)
