-- How many values of each raw column look like each type.
WITH sizes AS (
    SELECT 'applicants_untyped' AS table_name, count(*) AS row_count FROM applicants_untyped
    UNION ALL SELECT 'jobs_untyped', count(*) FROM jobs_untyped
    UNION ALL SELECT 'offers_untyped', count(*) FROM offers_untyped
    UNION ALL SELECT 'country_untyped', count(*) FROM country_untyped
    UNION ALL SELECT 'state_untyped', count(*) FROM state_untyped
    UNION ALL SELECT 'recruiters_untyped', count(*) FROM recruiters_untyped
    UNION ALL SELECT 'source_segmentation_untyped', count(*) FROM source_segmentation_untyped
    UNION ALL SELECT 'job_segmentation_untyped', count(*) FROM job_segmentation_untyped
    UNION ALL SELECT 'application_status_alignment_untyped', count(*)
    FROM application_status_alignment_untyped
)
SELECT
    table_name, position, row_count,
    sum(if(value IS NOT NULL, n, 0))::BIGINT AS non_null,
    sum(if(as_boolean IS NOT NULL, n, 0))::BIGINT AS boolean_tokens,
    sum(if(as_double IS NOT NULL, n, 0))::BIGINT AS numbers,
    sum(if(default_time IS NOT NULL, n, 0))::BIGINT AS default_times,
    sum(if(ampm_time IS NOT NULL, n, 0))::BIGINT AS ampm_times,
    sum(if(contains(value, '.'), n, 0))::BIGINT AS with_dot,
    sum(if(contains(value, ':'), n, 0))::BIGINT AS with_colon
FROM ${raw_columns}
JOIN sizes USING (table_name)
LEFT JOIN ${raw_values} USING (table_name, header)
GROUP BY ALL
