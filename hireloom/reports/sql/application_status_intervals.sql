-- Each distinct event of an application, until the next one.
WITH events AS (
    SELECT application_id, application_status, created_date, max(application_status_rank) AS rank
    FROM applicants_typed
    LEFT JOIN ${status_alignment} ON ats_application_status = application_status
    WHERE application_id IS NOT NULL AND application_status IS NOT NULL AND created_date IS NOT NULL
    GROUP BY ALL
)
SELECT application_id, (row_number() OVER in_order)::INTEGER AS step_number,
    application_status, created_date,
    lead(application_status) OVER in_order AS next_status,
    lead(created_date) OVER in_order AS left_date,
    left_date - created_date AS days_in_status
FROM events
WINDOW in_order AS (
    PARTITION BY application_id ORDER BY created_date, rank NULLS LAST, application_status)
