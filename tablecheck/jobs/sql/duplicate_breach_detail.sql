-- uses: records
SELECT query_id, source_location, run_date,
       (detail -> 'columns_checked')::VARCHAR[] AS columns_checked,
       (detail ->> 'duplicate_groups')::BIGINT AS duplicate_groups,
       (detail ->> 'total_count')::BIGINT AS total_count,
       (detail ->> 'failure_percentage')::DOUBLE AS failure_percentage,
       (detail ->> 'threshold_allowed')::DOUBLE AS threshold_allowed
FROM (SELECT *, TRY_CAST(error_message AS JSON) AS detail FROM records)
WHERE (detail ->> 'reason') = 'DUPLICATE_THRESHOLD_BREACH'
