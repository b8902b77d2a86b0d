-- uses: records
SELECT source_location, rule_id, column_name, d.run_date,
       max(r.run_date) FILTER (r.run_date < d.run_date) AS previous_run_date,
       min(r.run_date) FILTER (r.run_date > d.run_date) AS next_run_date
FROM (SELECT DISTINCT source_location, run_date FROM records) d JOIN records r USING (source_location)
GROUP BY source_location, rule_id, column_name, d.run_date
HAVING NOT bool_or(r.run_date = d.run_date) AND previous_run_date IS NOT NULL AND next_run_date IS NOT NULL
