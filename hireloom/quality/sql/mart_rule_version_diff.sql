-- Differences from the earlier rules. Without first names no row counts as anonymized.
WITH unmarked AS MATERIALIZED (
    SELECT * REPLACE (NULL::VARCHAR AS first_name) FROM applicants_typed
),
earlier AS (WITH applicants_typed AS (FROM unmarked) FROM ${application_milestones}),
latest AS ${application_milestones}
SELECT 'application_removed' AS difference, application_id AS entity_id,
    NULL::VARCHAR AS old_value, NULL::VARCHAR AS new_value
FROM earlier ANTI JOIN latest USING (application_id)
UNION ALL
SELECT 'application_added', application_id, NULL, NULL
FROM latest ANTI JOIN earlier USING (application_id)
UNION ALL
SELECT 'screen_pending_date', application_id, earlier.date_application_screen::VARCHAR AS old_value,
    latest.date_application_screen_pending::VARCHAR AS new_value
FROM earlier JOIN latest USING (application_id)
WHERE old_value IS DISTINCT FROM new_value
UNION ALL
SELECT 'job_status', job_req_id, job_req_status_manual_update, job_req_status
FROM ${dedupe_jobs}
WHERE job_req_id IS NOT NULL AND job_req_status IS DISTINCT FROM job_req_status_manual_update
