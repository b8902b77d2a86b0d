-- uses: records
SELECT rule_type, candidate_threshold, count(*) AS run_count,
       count(*) FILTER (failure_percentage > candidate_threshold) AS would_fail,
       count(*) FILTER (failure_percentage > candidate_threshold AND rule_status = 'PASS') AS newly_failing,
       count(*) FILTER (failure_percentage <= candidate_threshold AND rule_status = 'FAIL') AS newly_passing
FROM records, unnest([0, 0.001, 0.01, 0.05, 0.2]::DOUBLE[]) t(candidate_threshold)
WHERE rule_status IN ('PASS', 'FAIL')
GROUP BY rule_type, candidate_threshold
