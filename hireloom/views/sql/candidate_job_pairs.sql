-- The candidates of each job.
SELECT DISTINCT candidate_id, job_req_id FROM applicants_typed
