-- Each job once for every combination of its rows in the three sheets.
SELECT job_req_id, job_title AS job_posting_title,
    std_map_job_category_major AS segmentation_job_category_major,
    std_map_job_category_minor AS segmentation_job_category_minor,
    std_map_job_category_specific AS segmentation_job_category_specific,
    std_map_job_level AS segmentation_job_level,
    if(state_province_other[:2] IN ('US', 'CA'), job_state_name, NULL) AS job_state_province_name,
    job_country AS job_country_name,
    if(is_job_opening_evergreen, 'Sourcing/Pipeline', requisition_type) AS job_position_type,
    if(flsa_status_us_only = 'No FLSA Required', 'Non-Exempt', flsa_status_us_only)
        AS job_overtime_compensation_type,
    ifnull(job_function_type, job_function_type_1) AS job_family_group_name
FROM ${job_attributes}
LEFT JOIN job_segmentation_untyped USING (job_title)
LEFT JOIN state_untyped USING (state_province_other)
LEFT JOIN country_untyped USING (job_location_country)
