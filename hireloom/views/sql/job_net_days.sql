-- The age of each open job, less its hold.
SELECT job_req_id, elapsed_days_job_open - elapsed_days_job_in_hold_status AS net_days
FROM ${job_ageing}
