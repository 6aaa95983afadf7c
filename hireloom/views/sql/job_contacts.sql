-- The recruiter and hiring manager of each job.
SELECT job_req_id, recruiter_name,
    hiring_manager_first_name || ' ' || hiring_manager_last_name AS hiring_manager_name
FROM ${job_attributes}
