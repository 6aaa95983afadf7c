-- The source, standing and ending of each survivor.
WITH histories AS (
    SELECT application_id,
        max(source_details) AS application_source_name,
        max(MAP {'Yes': 'Internal', 'No': 'External'}[is_internal]) AS application_source_type,
        max(if_employee_referral_provide_name) AS application_source_referral_name,
        max(std_map_broad_source_category) AS segmentation_application_source_category,
        max(std_map_specific_source) AS segmentation_application_source_specific_name,
        max(application_current_status) AS current_status,
        max(application_status) AS greatest_status,
        max(created_date) FILTER (application_status = application_current_status) AS current_since,
        max(created_date) AS last_event
    FROM ${survivor_histories}
    LEFT JOIN source_segmentation_untyped ON ats_source_details = source_details
    GROUP BY application_id
),
steps AS (
    SELECT application_id, application_step_name AS step,
        (step IN ('Rejected', 'Withdrawn', 'Rescinded')) IS TRUE AS ended
    FROM ${dedupe_applications}
)
SELECT h.* EXCLUDE (current_status, greatest_status, current_since, last_event),
    step AS application_current_step,
    current_status AS application_current_status,
    if(ended, greatest_status, NULL) AS application_disposition_reason,
    ended AS is_application_dispositioned,
    (step = 'Rejected') IS TRUE AS is_application_rejected,
    (step = 'Rescinded') IS TRUE AS is_application_rescinded,
    (step = 'Withdrawn') IS TRUE AS is_application_withdrawn,
    current_since AS date_application_current_status,
    if(ended, last_event, NULL) AS date_application_dispositioned,
    if(step = 'Rejected', last_event, NULL) AS date_application_rejected,
    if(step = 'Withdrawn', last_event, NULL) AS date_application_withdrawn
FROM histories h JOIN steps USING (application_id)
