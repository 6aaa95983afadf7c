-- Seats by status in the stored extract and in the new one.
WITH snapshots AS (
    SELECT * FROM ${fact_job_opening}
    UNION ALL (
        WITH applicants_typed AS ${stage_applicants}, jobs_typed AS ${stage_jobs}
        SELECT * REPLACE (DATE '2025-09-30' AS snapshot) FROM ${fact_job_opening}
    )
)
SELECT snapshot, job_opening_status, count(*) AS seats, count(application_key) AS filled_seats,
    count(DISTINCT job_req_id) AS jobs
FROM snapshots GROUP BY ALL
