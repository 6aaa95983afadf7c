-- The versions of each job, latest first, with all other columns breaking ties.
SELECT *, row_number() OVER (
    PARTITION BY job_req_id
    ORDER BY approved_date DESC, date_created DESC, job_shift DESC, job_posting_type DESC,
        employee_class DESC, owner DESC, eeo_category DESC, job_posting_function DESC,
        elt_member_first_name DESC, l_3_manager_last_name DESC, target_start_date DESC,
        recruiter_last_name DESC, currently_with_approver_first_name DESC, flsa_status_us_only DESC,
        closed_date DESC, hr_business_partner_last_name DESC, requisition_taken_off_hold_date DESC,
        job_posting_city DESC, job_req_status_manual_update DESC, state_province_other DESC,
        hiring_manager_user_sys_id DESC, headcount_type DESC, hr_business_partner_user_sys_id DESC,
        job_title DESC, city DESC, elt_member_last_name DESC, tier DESC, intake_completed_date DESC,
        company DESC, requisition_status DESC, requisition_type DESC, recruiting_team_comments DESC,
        business_unit DESC, job_function_type_1 DESC, job_function_type DESC,
        currently_with_approver_last_name DESC, job_location_country DESC, department DESC,
        location DESC, cost_center DESC, employee_type DESC, pay_grade DESC,
        hiring_manager_last_name DESC, region DESC, regular_temporary DESC,
        job_posting_state_province_other DESC, l_3_manager_first_name DESC,
        recruiter_first_name DESC, job_posting_country DESC,
        replacement_or_redeployment_for_please_add_employee_name DESC, division DESC,
        requisition_put_on_hold_date DESC, hr_business_partner_first_name DESC, confidential DESC,
        number_of_openings DESC, hiring_manager_first_name DESC, global_nickname DESC
) AS preference
FROM jobs_typed
