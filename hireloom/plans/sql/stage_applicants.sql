-- The raw status events in their declared types.
SELECT * REPLACE (
    strptime(created_date, ${time_formats})::DATE AS created_date,
    strptime(app_job_start_date, ${time_formats})::DATE AS app_job_start_date,
    strptime(application_date, ${time_formats})::DATE AS application_date,
    strptime(hired_on, ${time_formats})::DATE AS hired_on,
    candidate_id::DECIMAL(38, 18)::BIGINT AS candidate_id,
    application_id::DECIMAL(38, 18)::BIGINT AS application_id,
    job_req_id::DECIMAL(38, 18)::BIGINT AS job_req_id
), 'Acme' AS global_nickname
FROM applicants_untyped
