-- Live survivors on open jobs, idle for more than 30 days at the end of 2024.
SELECT application_id, s.job_req_id, recruiter_name, s.application_current_status,
    ifnull(max(h.created_date), application_date) AS last_activity,
    DATE '2024-12-31' - last_activity AS idle_days
FROM ${dedupe_applications} s
JOIN ${job_attributes} j ON j.job_req_id = s.job_req_id AND is_open
JOIN applicants_typed h USING (application_id, application_date)
WHERE application_status_ranker IS NOT NULL
GROUP BY application_id, application_date, s.job_req_id, recruiter_name,
    s.application_current_status
HAVING count(hired_on) = 0 AND idle_days > 30
