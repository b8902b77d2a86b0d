-- uses: records
-- Going through text takes halves of the shortest decimal form away from zero.
SELECT query_id, run_date, table_name, rule_id, rule_type, column_name, rule_expression,
       total_record_count, failed_record_count,
       round(failure_percentage::VARCHAR::DECIMAL(38, 25), 4)::VARCHAR::DOUBLE AS failure_percentage,
       threshold, rule_status
FROM records
