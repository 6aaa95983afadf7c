-- The status and events of each incoming application beside the stored ones.
WITH sides AS (
    SELECT is_new, application_id, max(application_current_status) AS status,
        list(DISTINCT [application_status, created_date::VARCHAR]) AS events
    FROM (SELECT false AS is_new, * FROM applicants_typed
          UNION ALL SELECT true, * FROM ${stage_applicants})
    WHERE application_id IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT n.application_id, o.events IS NULL AS is_new, o.status AS old_status,
        n.status AS new_status,
        len(list_distinct(list_concat(n.events, o.events))) AS all_events,
        all_events - ifnull(len(o.events), 0) AS added_events,
        all_events - len(n.events) AS removed_events
    FROM sides n LEFT JOIN sides o ON o.application_id = n.application_id AND NOT o.is_new
    WHERE n.is_new
)
SELECT application_id,
    CASE WHEN is_new THEN 'new'
         WHEN old_status IS DISTINCT FROM new_status THEN 'status_changed'
         WHEN added_events > 0 OR removed_events > 0 THEN 'history_changed'
         ELSE 'unchanged' END AS change_kind,
    old_status, new_status, added_events, removed_events
FROM compared
