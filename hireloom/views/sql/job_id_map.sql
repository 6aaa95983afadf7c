-- The key, ids and title of each job.
SELECT md5(job_req_id || '|Acme') AS job_req_key, job_req_id::VARCHAR AS job_req_id,
    NULL::VARCHAR AS crm_job_req_id, job_title
FROM ${latest_job_versions}
