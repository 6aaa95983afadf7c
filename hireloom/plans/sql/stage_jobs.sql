-- The raw job versions in their declared types.
SELECT * REPLACE (
    strptime(target_start_date, ${time_formats})::DATE AS target_start_date,
    strptime(closed_date, ${time_formats})::DATE AS closed_date,
    strptime(requisition_taken_off_hold_date, ${time_formats})::DATE
        AS requisition_taken_off_hold_date,
    strptime(requisition_put_on_hold_date, ${time_formats})::DATE AS requisition_put_on_hold_date,
    strptime(intake_completed_date, ${time_formats})::DATE AS intake_completed_date,
    strptime(date_created, ${time_formats})::DATE AS date_created,
    strptime(approved_date, ${time_formats}) AS approved_date,
    job_req_id::DECIMAL(38, 18)::BIGINT AS job_req_id,
    hiring_manager_user_sys_id::DECIMAL(38, 18)::BIGINT AS hiring_manager_user_sys_id,
    hr_business_partner_user_sys_id::DECIMAL(38, 18)::BIGINT AS hr_business_partner_user_sys_id,
    number_of_openings::DECIMAL(38, 18)::BIGINT AS number_of_openings
), 'Acme' AS global_nickname
FROM jobs_untyped
