-- Jobs, applications and hires per recruiter. Inside a list, a job without an id counts too.
SELECT recruiter_name, recruitment_team, count(DISTINCT [job_req_id]) AS jobs,
    count(DISTINCT [job_req_id]) FILTER (is_open) AS open_jobs,
    count(application_id) AS applications, count(date_hire) AS hires,
    avg(elapsed_days_to_hire) AS mean_days_to_hire,
    (rank() OVER (PARTITION BY recruitment_team ORDER BY hires DESC))::INTEGER AS team_rank
FROM ${job_attributes}
JOIN ${dim_recruiter} USING (recruiter_name)
LEFT JOIN ${application_milestones} USING (job_req_id)
GROUP BY recruiter_name, recruitment_team
