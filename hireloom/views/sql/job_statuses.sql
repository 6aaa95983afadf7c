-- The hand-kept and the reported status of each job.
SELECT job_req_id, job_req_status_manual_update, job_req_status FROM ${dedupe_jobs}
