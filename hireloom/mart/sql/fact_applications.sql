-- Milestones and outcomes in the declared columns.
WITH applications AS (
    SELECT m.* EXCLUDE (application_id, job_req_id), o.* EXCLUDE application_id,
        application_id::VARCHAR AS application_id, job_req_id::VARCHAR AS job_req_id
    FROM ${application_milestones} m JOIN ${application_outcomes} o USING (application_id)
),
declared AS (
    SELECT md5(application_id || '|Acme') AS application_key, application_id,
        NULL::VARCHAR AS crm_application_id,
        (SELECT max(customer_key) FROM ${tenant_keys}) AS customer_key,
        md5(candidate_id || '|Acme') AS applicant_key, candidate_id::VARCHAR AS applicant_id,
        md5(job_req_id || '|Acme') AS job_req_key, job_req_id,
        application_source_name, application_source_type,
        NULL::VARCHAR AS application_source_category, application_source_referral_name,
        NULL::VARCHAR AS application_source_referral_email, application_current_step,
        application_current_status, application_disposition_reason, is_application_dispositioned,
        is_application_rejected, is_application_rescinded, is_application_withdrawn,
        NULL::BOOLEAN AS is_peak_application_reviewed,
        NULL::VARCHAR AS peak_applications_pending_review_group,
        NULL::VARCHAR AS segmentation_application_source_type,
        segmentation_application_source_category, segmentation_application_source_specific_name,
        date_application_created, date_application_current_status, date_application_dispositioned,
        NULL AS date_application_lead, NULL AS date_application_new, date_application_rejected,
        date_application_review, date_application_screen, date_application_screen_pending,
        NULL AS date_application_screen_successful, date_application_withdrawn, date_hire,
        date_hm_interview, date_hm_interview_pending, NULL AS date_hm_interview_successful,
        date_pre_employment_complete, date_pre_employment_start, date_ready_for_start, date_start,
        date_submit_offer_request, date_submit_to_hm, date_verbal_offer_accept,
        date_verbal_offer_extend, date_written_offer_accept, date_written_offer_extend,
        elapsed_days_to_hire, elapsed_days_to_hm_interview, elapsed_days_to_offer_accept,
        NULL::BIGINT AS elapsed_days_to_start
    FROM applications
)
SELECT COLUMNS(lambda name: NOT regexp_full_match(name, '(date|elapsed)_.*')),
    COLUMNS('^date_')::TIMESTAMP, COLUMNS('^elapsed_')
FROM declared
