-- The milestones of each survivor, and the days to three of them from the opening of its job.
WITH events AS ${survivor_histories},
greatest_values AS (
    SELECT application_id, max(candidate_id) AS candidate_id, max(job_req_id) AS job_req_id,
        max(application_date) AS date_application_created, max(hired_on) AS date_hire,
        max(app_job_start_date) AS date_start, max(approved_date)::DATE AS opened
    FROM events LEFT JOIN jobs_typed USING (job_req_id)
    GROUP BY application_id
)
SELECT application_id, candidate_id, job_req_id, date_application_created,
    m.* EXCLUDE application_id, date_hire, date_start,
    date_hire - opened AS elapsed_days_to_hire,
    date_hm_interview - opened AS elapsed_days_to_hm_interview,
    date_verbal_offer_accept - opened AS elapsed_days_to_offer_accept
FROM greatest_values JOIN ${milestone_dates} m USING (application_id)
