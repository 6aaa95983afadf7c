-- Each survivor at its current status, with the greatest ids and keys of its history.
WITH histories AS (
    SELECT application_id,
        max(md5(candidate_id || '|Acme')) AS applicant_key,
        max(candidate_id)::VARCHAR AS applicant_id,
        max(md5(job_req_id || '|Acme')) AS job_req_key, max(job_req_id)::VARCHAR AS job_req_id,
        md5(max(recruiter_name) || '|Acme') AS recruiter_key,
        max(md5(recruiter_name)) AS recruiter_id, max(recruiter_name) AS recruiter_name
    FROM ${survivor_histories} LEFT JOIN ${job_attributes} USING (job_req_id)
    GROUP BY application_id
),
survivors AS (
    SELECT application_id, application_step_name AS step, ats_application_status AS status,
        application_date AS applied
    FROM ${dedupe_applications}
)
SELECT md5(application_id || '|Acme|' || step || '|' || status || '|' || applied)
        AS recruitment_transaction_key,
    (SELECT max(customer_key) FROM ${tenant_keys}) AS customer_key,
    md5(application_id || '|Acme') AS application_key, application_id::VARCHAR AS application_id,
    histories.* EXCLUDE application_id,
    strftime(applied, '%Y%m%d')::BIGINT AS date_key, applied AS date_actual,
    md5(step || '|' || status || '|Acme') AS application_status_key,
    step AS application_step, status AS application_status,
    applied AS date_application_status, applied::TIMESTAMP AS event_datetime
FROM survivors JOIN histories USING (application_id)
