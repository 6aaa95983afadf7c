-- Job ids of the history that no job has; null counts as an id.
SELECT job_req_id, count(*) AS history_rows, count(DISTINCT application_id) AS applications
FROM applicants_typed a ANTI JOIN jobs_typed j ON j.job_req_id IS NOT DISTINCT FROM a.job_req_id
GROUP BY job_req_id
