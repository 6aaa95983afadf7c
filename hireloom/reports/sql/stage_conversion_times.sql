-- Who counts in each move between stages, and who made it.
WITH measures(move, measure) AS (VALUES
    (1, 'include_for_application_complete_to_application_review'),
    (2, 'include_for_application_review_to_application_screen'),
    (3, 'include_for_application_screen_to_application_submit_to_hm'),
    (4, 'include_for_submit_to_hm_to_include_for_hm_interview'),
    (5, 'include_for_hm_interview_to_application_verbal_offer_accept'),
    (6, 'include_for_verbal_offer_accept_to_application_hire')
),
included AS (
    SELECT DISTINCT ats_application_status AS application_current_status, name AS measure
    FROM (UNPIVOT application_status_alignment_untyped ON COLUMNS('^include_for_'))
    WHERE value = 'Yes'
),
applications AS (
    SELECT measure, [date_application_created, date_application_review, date_application_screen,
        date_submit_to_hm, date_hm_interview, date_verbal_offer_accept, date_hire] AS dates
    FROM ${application_milestones}
    JOIN ${dedupe_applications} USING (application_id)
    JOIN included USING (application_current_status)
)
SELECT measure, count(dates[move]) AS eligible,
    count(*) FILTER (dates[move + 1] >= dates[move]) AS converted,
    converted / nullif(eligible, 0) AS conversion_rate,
    avg(dates[move + 1] - dates[move]) FILTER (dates[move + 1] >= dates[move]) AS mean_days
FROM measures LEFT JOIN applications USING (measure)
GROUP BY measure
