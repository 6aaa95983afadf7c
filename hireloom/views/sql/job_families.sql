-- Jobs per family.
SELECT ifnull(job_function_type, job_function_type_1) AS job_family_group_name, count(*) AS jobs
FROM ${latest_job_versions} GROUP BY ALL
