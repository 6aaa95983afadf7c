-- The approvals of each job.
SELECT job_req_id, count(approved_date) AS approvals,
    max(approved_date)::DATE - min(approved_date)::DATE AS days_revised,
    days_revised / nullif(approvals - 1, 0) AS days_per_revision
FROM jobs_typed GROUP BY job_req_id
