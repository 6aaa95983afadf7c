-- Rows in which a date that should follow another comes before it.
WITH application_gaps AS (
    SELECT 'application' AS entity, application_id AS entity_id,
        application_date - created_date AS event_before_application,
        application_date - hired_on AS hire_before_application,
        hired_on - app_job_start_date AS start_before_hire
    FROM applicants_typed
),
job_gaps AS (
    SELECT 'job' AS entity, job_req_id AS entity_id,
        date_created - approved_date::DATE AS approved_before_created,
        approved_date::DATE - closed_date AS closed_before_approved,
        requisition_put_on_hold_date - requisition_taken_off_hold_date AS resumed_before_hold
    FROM jobs_typed
)
SELECT entity, entity_id, name AS rule_name, count(*) AS bad_rows, max(value) AS worst_days
FROM (
    FROM (UNPIVOT application_gaps ON COLUMNS('_before_'))
    UNION ALL FROM (UNPIVOT job_gaps ON COLUMNS('_before_'))
)
WHERE value > 0
GROUP BY ALL
