-- Every open job with every team.
WITH open_jobs AS (FROM ${job_attributes} WHERE is_open AND job_req_id IS NOT NULL),
grid AS (
    SELECT job_req_id, recruitment_team,
        bool_or(j.recruiter_name = r.recruiter_name) IS TRUE AS is_current_team
    FROM open_jobs j LEFT JOIN recruiters_untyped r ON recruitment_team IS NOT NULL
    GROUP BY ALL
)
SELECT *, count(*) FILTER (is_current_team) OVER (PARTITION BY recruitment_team) AS team_open_jobs
FROM grid
