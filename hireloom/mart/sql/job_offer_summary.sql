-- Per job id in the history, the last accepted offer and whether any application was ended.
SELECT job_req_id,
    max(created_date) FILTER (application_status = 'Offer Accepted') AS date_verbal_offer_accept,
    bool_or(application_step_name IN ('Rejected', 'Withdrawn', 'Rescinded')) IS TRUE
        AS is_application_dispositioned
FROM applicants_typed
LEFT JOIN ${status_alignment} ON ats_application_status = application_current_status
GROUP BY job_req_id
