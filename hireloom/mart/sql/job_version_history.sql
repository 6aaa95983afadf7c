-- Each approved version of a job, until the next one.
WITH versions AS (
    SELECT * FROM ${ranked_job_versions}
    WHERE job_req_id IS NOT NULL AND approved_date IS NOT NULL
    QUALIFY preference = min(preference) OVER (PARTITION BY job_req_id, approved_date)
)
SELECT job_req_id, (row_number() OVER by_time)::INTEGER AS version_number,
    approved_date AS valid_from, lead(approved_date) OVER by_time AS valid_to,
    valid_to IS NULL AS is_current, job_req_status_manual_update, number_of_openings,
    recruiter_first_name || ' ' || recruiter_last_name AS recruiter_name
FROM versions
WINDOW by_time AS (PARTITION BY job_req_id ORDER BY approved_date)
