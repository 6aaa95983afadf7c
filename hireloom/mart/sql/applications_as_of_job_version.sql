-- Each survivor with the highest version of its job approved by the day of applying.
SELECT application_id, s.job_req_id, application_date, version_number, v.recruiter_name,
    j.recruiter_name AS current_recruiter_name,
    (v.recruiter_name <> j.recruiter_name) IS TRUE AS handed_over
FROM ${dedupe_applications} s
JOIN ${job_attributes} j ON j.job_req_id = s.job_req_id
LEFT JOIN ${job_version_history} v
    ON v.job_req_id = s.job_req_id AND valid_from::DATE <= application_date
WHERE application_id IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY application_id ORDER BY version_number DESC)
