-- The division, business unit and department of each job.
SELECT job_req_id, division AS organizational_division_name, business_unit AS business_unit_name,
    department AS department_name
FROM ${latest_job_versions}
