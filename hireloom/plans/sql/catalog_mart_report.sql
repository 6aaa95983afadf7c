-- Hiring per country and job category in the mart that is built on the raw extracts.
WITH applicants_typed AS MATERIALIZED ${stage_applicants}, jobs_typed AS MATERIALIZED ${stage_jobs},
segments AS (
    SELECT job_req_key, max(job_country_name) AS job_country_name,
        max(segmentation_job_category_major) AS segmentation_job_category_major
    FROM ${dim_job_requisition} GROUP BY job_req_key
),
fact_rows AS (
    SELECT job_req_key, event_name FROM ${fact_job_requisition_transactions}
    UNION ALL BY NAME
    SELECT job_req_key, 1 AS application, date_hire, elapsed_days_to_hire FROM ${fact_applications}
    UNION ALL BY NAME
    SELECT job_req_key, recruiter_key FROM ${fact_recruitment_transactions}
    UNION ALL BY NAME
    SELECT job_req_key, job_inventory_key, application_key FROM ${fact_job_opening}
)
SELECT job_country_name, segmentation_job_category_major, count(DISTINCT job_req_key) AS jobs,
    count(DISTINCT job_req_key) FILTER (event_name = 'Job Closed') AS closed_jobs,
    count(application) AS applications, count(date_hire) AS hires,
    avg(elapsed_days_to_hire) AS mean_days_to_hire, count(DISTINCT recruiter_key) AS recruiters,
    count(DISTINCT job_inventory_key) AS seats,
    count(DISTINCT job_inventory_key) FILTER (application_key IS NOT NULL) AS filled_seats
FROM segments LEFT JOIN fact_rows USING (job_req_key)
WHERE job_req_key IS NOT NULL
GROUP BY ALL
