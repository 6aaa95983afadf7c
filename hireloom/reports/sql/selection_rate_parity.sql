-- Hire rates per job function and demographic group.
WITH applications AS (
    SELECT job_posting_function AS job_function, date_hire, gender, ethnicity, race
    FROM ${application_milestones}
    JOIN (
        SELECT application_id, max(COLUMNS(['gender', 'ethnicity', 'race']))
        FROM ${survivor_histories} GROUP BY application_id
    ) USING (application_id)
    LEFT JOIN ${latest_job_versions} USING (job_req_id)
),
rates AS (
    SELECT job_function, attribute, group_value, count(*) AS applications,
        count(date_hire) AS hires, count(date_hire) / count(*) AS selection_rate,
        if(group_value IS NOT NULL AND count(*) >= 30, selection_rate, NULL) AS comparable
    FROM applications
    UNPIVOT INCLUDE NULLS (group_value FOR attribute IN (gender, ethnicity, race))
    GROUP BY job_function, attribute, group_value
)
SELECT * EXCLUDE comparable,
    comparable / nullif(max(comparable) OVER (PARTITION BY job_function, attribute), 0)
        AS impact_ratio
FROM rates
