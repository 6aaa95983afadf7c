-- Applications per cohort whose furthest stage is each stage or a later one.
WITH furthest AS (
    SELECT date_trunc('month', date_application_created)::DATE AS cohort_month,
        CASE WHEN date_hire IS NOT NULL THEN 7 WHEN date_verbal_offer_accept IS NOT NULL THEN 6
             WHEN date_hm_interview IS NOT NULL THEN 5 WHEN date_submit_to_hm IS NOT NULL THEN 4
             WHEN date_application_screen IS NOT NULL THEN 3
             WHEN date_application_review IS NOT NULL THEN 2 ELSE 1 END AS reached
    FROM ${application_milestones}
),
stages(stage_number, stage) AS (
    VALUES (1, 'applied'), (2, 'reviewed'), (3, 'screened'), (4, 'submitted'), (5, 'interviewed'),
        (6, 'accepted'), (7, 'hired')
)
SELECT cohort_month, stage_number, stage, count(*) FILTER (reached >= stage_number) AS applications,
    applications / nullif(count(*) FILTER (stage_number > 1 AND reached >= stage_number - 1), 0)
        AS share_of_previous,
    applications / count(*) AS share_of_applied
FROM furthest, stages
GROUP BY cohort_month, stage_number, stage
