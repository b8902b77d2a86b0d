-- uses: records
WITH samples AS (
    SELECT source_location, column_name, try(json_extract(failed_sample_data, '$[*]')) AS objects,
           '/' || replace(replace(upper(column_name), '~', '~0'), '/', '~1') AS member
    FROM records
    WHERE column_name IS NOT NULL
),
counted AS (
    SELECT source_location, column_name, json_extract_string(object, member) AS bad_value, count(*) AS sample_count
    FROM samples, unnest(objects) o(object)
    WHERE list_bool_and(list_transform(objects, lambda element: json_type(element) = 'OBJECT'))
      AND json_exists(object, member)
    GROUP BY ALL
)
SELECT source_location, column_name,
       row_number() OVER (
           PARTITION BY source_location, column_name ORDER BY sample_count DESC, bad_value NULLS FIRST)::INT AS place,
       bad_value, sample_count
FROM counted
QUALIFY place <= 3
