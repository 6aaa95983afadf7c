-- The values that the staged tables look up, with their rows.
SELECT lookup, lookup_key, count(*) AS source_rows
FROM (
    SELECT 'status' AS lookup, application_current_status AS lookup_key FROM applicants_typed
    UNION ALL SELECT 'source', source_details FROM applicants_typed
    UNION ALL SELECT 'title', job_title FROM jobs_typed
    UNION ALL SELECT 'state', state_province_other FROM jobs_typed
    UNION ALL SELECT 'country', job_location_country FROM jobs_typed
    UNION ALL SELECT 'recruiter', recruiter_first_name || ' ' || recruiter_last_name FROM jobs_typed
)
WHERE lookup_key IS NOT NULL
GROUP BY ALL
