-- Each dated life-cycle event of each job.
SELECT job_req_id, recruiter_name, event_name, date_actual
FROM (
    UNPIVOT ${job_attributes}
    ON date_job_created AS "Job Created", date_job_opened AS "Job Opened",
        date_job_hold AS "Job On Hold", date_job_closed AS "Job Closed"
    INTO NAME event_name VALUE date_actual
)
