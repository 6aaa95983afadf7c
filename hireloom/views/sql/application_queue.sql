-- The survivors of each job, newest first.
SELECT application_id, candidate_id, job_req_id, application_date, row_number() OVER (
    PARTITION BY job_req_id ORDER BY application_date DESC, application_id DESC) AS place
FROM ${dedupe_applications}
