-- The Kaplan-Meier curve of each tier, censored at the end of 2024.
WITH durations AS (
    SELECT tier, (closed_date <= DATE '2024-12-31') IS TRUE AS has_closed,
        if(has_closed, closed_date, DATE '2024-12-31') - date_job_opened AS days_open
    FROM ${job_attributes}
    WHERE job_req_id IS NOT NULL AND days_open >= 0
),
closings AS (
    SELECT tier, days_open,
        (SELECT count(*) FROM durations d
         WHERE d.tier IS NOT DISTINCT FROM c.tier AND d.days_open >= c.days_open) AS at_risk,
        count(*) AS closed_jobs
    FROM durations c WHERE has_closed GROUP BY tier, days_open
)
SELECT *, product(1 - closed_jobs / at_risk) OVER (PARTITION BY tier ORDER BY days_open) AS survival
FROM closings
