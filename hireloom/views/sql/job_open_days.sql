-- The age of each open job.
SELECT job_req_id, elapsed_days_job_open FROM ${job_ageing}
