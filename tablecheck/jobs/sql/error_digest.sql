-- uses: records
SELECT CASE WHEN try(json_type(error_message)) = 'VARCHAR'
            THEN regexp_replace(try(error_message ->> '$'), '[0-9]+', '#', 'g') END AS template,
       count(*) AS error_count, count(DISTINCT source_location) AS table_count,
       min(start_time) AS first_seen, max(start_time) AS last_seen
FROM records
WHERE rule_status = 'ERROR'
GROUP BY template
