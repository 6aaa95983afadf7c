-- The first rule that drops each application.
SELECT application_id,
    CASE WHEN bool_or(${row_is_anonymized}) THEN 'anonymized'
         WHEN count(known.job_req_id) = 0 THEN 'unknown_job'
         WHEN count(application_date) FILTER (known.job_req_id IS NOT NULL) = 0 THEN 'no_date'
         WHEN application_id IN (SELECT application_id FROM ${dedupe_applications}) THEN 'kept'
         ELSE 'duplicate' END AS outcome,
    count(*) AS history_rows
FROM applicants_typed
LEFT JOIN (SELECT DISTINCT job_req_id FROM jobs_typed) known USING (job_req_id)
WHERE application_id IS NOT NULL
GROUP BY application_id
