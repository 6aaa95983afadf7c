-- Each job's attributes, age and classification in the declared columns.
SELECT md5(j.job_req_id || '|Acme') AS job_req_key, j.job_req_id::VARCHAR AS job_req_id,
    no_text AS crm_job_req_id, customer_key, j.job_req_status,
    job_req_status_manual_update AS job_req_status_raw,
    number_of_openings AS total_number_of_openings_requested,
    NULL::BIGINT AS total_number_of_openings_available,
    no_text AS job_profile_id, eeo_category AS job_profile_name, job_posting_title,
    city AS job_city_name, job_state_province_name, job_country_name,
    location AS job_location_site_name, job_position_type, job_posting_type AS job_employment_type,
    job_shift AS job_experience_level, no_text AS job_compensation_type,
    job_overtime_compensation_type, pay_grade AS job_pay_grade_name,
    no_text AS finance_invoice_cancel_tier, no_text AS finance_invoice_forecast_hire_tier,
    no_text AS finance_invoice_forecast_open_tier, no_text AS finance_invoice_hire_tier,
    tier AS finance_invoice_open_tier, COLUMNS('^segmentation_'),
    intake_completed_date AS date_job_approved, no_date AS date_job_cancelled,
    no_text AS job_cancellation_reason, j.date_job_closed, j.date_job_created, j.date_job_hold,
    no_text AS job_hold_reason, j.date_job_opened, no_date AS date_job_posting_published,
    no_date AS date_job_posting_withdrawn, j.date_job_removed_hold, COLUMNS('^elapsed_'),
    no_text AS business_unit_id, business_unit AS business_unit_name,
    no_text AS cost_center_id, cost_center AS cost_center_name,
    no_text AS department_id, department AS department_name,
    no_text AS function_id, job_posting_function AS function_name, company AS industry_name,
    hiring_manager_user_sys_id::VARCHAR AS hiring_manager_id,
    hiring_manager_first_name || ' ' || hiring_manager_last_name AS hiring_manager_name,
    no_text AS hiring_manager_email,
    no_text AS job_family_id, owner AS job_family_name, job_family_group_name,
    confidential AS job_grade_name,
    no_text AS organizational_division_id, division AS organizational_division_name,
    no_text AS region_id, region AS region_name, no_text AS recruiters,
    no_text AS org_leadership_hierarchy_1_level_up,
    elt_member_first_name || ' ' || elt_member_last_name AS org_leadership_hierarchy_2_levels_up,
    l_3_manager_first_name || ' ' || l_3_manager_last_name AS org_leadership_hierarchy_3_levels_up,
    no_text AS org_leadership_hierarchy_4_levels_up,
    hr_business_partner_first_name || ' ' || hr_business_partner_last_name
        AS org_leadership_hierarchy_5_levels_up,
    no_text AS org_leadership_hierarchy_6_levels_up,
    no_text AS org_leadership_hierarchy_7_levels_up,
    no_text AS org_leadership_hierarchy_8_levels_up,
    no_text AS org_leadership_hierarchy_9_levels_up
FROM ${dedupe_jobs} j
JOIN ${job_ageing} a ON a.job_req_id IS NOT DISTINCT FROM j.job_req_id
JOIN ${job_classification} c ON c.job_req_id IS NOT DISTINCT FROM j.job_req_id,
${tenant_keys},
(SELECT NULL::VARCHAR AS no_text, NULL::DATE AS no_date)
