-- The best valid row per application, and of those the best per candidate and job.
WITH per_application AS (
    SELECT application_id, candidate_id, job_req_id, application_date, created_date,
        application_status, application_current_status, application_status_name,
        application_step_name, ats_application_status, application_disposition_type,
        if(application_disposition_type IS NULL, application_status_rank, NULL)
            AS application_status_ranker
    FROM applicants_typed
    SEMI JOIN jobs_typed USING (job_req_id)
    ANTI JOIN (FROM applicants_typed WHERE ${row_is_anonymized}) USING (application_id)
    LEFT JOIN ${status_alignment} ON ats_application_status = application_current_status
    WHERE application_date IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY application_id
        ORDER BY application_status_ranker DESC, application_date DESC, created_date DESC,
            application_status DESC, candidate_id DESC, job_req_id DESC,
            application_current_status DESC, application_status_name DESC,
            application_step_name DESC, application_disposition_type DESC)
)
SELECT * FROM per_application
QUALIFY 1 = row_number() OVER (
    PARTITION BY candidate_id, job_req_id
    ORDER BY application_status_ranker DESC, application_date DESC, application_id DESC)
