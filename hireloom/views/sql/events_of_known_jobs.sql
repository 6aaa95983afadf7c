-- Events whose job is in the jobs extract.
SELECT application_id, application_status, created_date
FROM applicants_typed SEMI JOIN jobs_typed USING (job_req_id)
