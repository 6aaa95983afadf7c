-- The approval time of each raw job version.
SELECT job_req_id, approved_date FROM ${stage_jobs}
