-- Days from opening to hire by region and quarter.
SELECT region, date_trunc('quarter', date_hire)::DATE AS hire_quarter, count(*) AS hires,
    avg(elapsed_days_to_hire) AS mean_days,
    quantile_cont(elapsed_days_to_hire, 0.5) AS median_days,
    quantile_cont(elapsed_days_to_hire, 0.9) AS p90_days
FROM ${application_milestones} LEFT JOIN ${latest_job_versions} USING (job_req_id)
WHERE elapsed_days_to_hire IS NOT NULL
GROUP BY ALL
