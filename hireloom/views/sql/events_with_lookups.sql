-- Events with every step and source category that the sheets give them.
SELECT application_id, application_status, created_date, application_step_name,
    std_map_broad_source_category
FROM applicants_typed
LEFT JOIN application_status_alignment_untyped ON ats_application_status = application_status
LEFT JOIN source_segmentation_untyped ON ats_source_details = source_details
