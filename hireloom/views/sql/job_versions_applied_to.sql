-- Whether the job of each version is in the history.
SELECT job_req_id, approved_date,
    EXISTS (FROM applicants_typed a WHERE a.job_req_id = j.job_req_id) AS has_applications
FROM jobs_typed j
