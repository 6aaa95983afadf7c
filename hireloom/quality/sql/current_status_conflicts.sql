-- Claimed current statuses that the application did not have on its last day.
SELECT application_id, application_current_status,
    max(created_date) FILTER (application_status = application_current_status) AS status_date,
    last_event_date
FROM applicants_typed
JOIN (SELECT application_id, max(created_date) AS last_event_date FROM applicants_typed GROUP BY 1)
    USING (application_id)
WHERE application_current_status IS NOT NULL
GROUP BY ALL
HAVING status_date IS DISTINCT FROM last_event_date
    OR bool_or(application_status = application_current_status) IS NOT TRUE
