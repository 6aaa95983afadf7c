-- The position type of each job.
SELECT job_req_id, requisition_type,
    if(is_job_opening_evergreen, 'Sourcing/Pipeline', requisition_type) AS position_type
FROM ${job_attributes}
