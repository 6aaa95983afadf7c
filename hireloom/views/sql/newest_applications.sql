-- The newest row per application, and of those the newest per candidate and job.
SELECT DISTINCT ON (candidate_id, job_req_id) *
FROM (
    SELECT DISTINCT ON (application_id) application_id, candidate_id, job_req_id, application_date
    FROM applicants_typed ORDER BY application_date DESC, candidate_id DESC, job_req_id DESC
)
ORDER BY application_date DESC, application_id DESC
