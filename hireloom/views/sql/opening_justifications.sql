-- The reason for each job.
SELECT job_req_id, headcount_type, job_opening_justification FROM ${job_attributes}
