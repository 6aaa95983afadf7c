-- The latest version of each job, with the attributes derived from it alone.
SELECT *,
    (job_req_status_manual_update IN ('Approved', 'Open')) IS TRUE AS is_open,
    if(number_of_openings > 0, number_of_openings, 1) AS seats,
    date_created AS date_job_created,
    approved_date::DATE AS date_job_opened,
    requisition_put_on_hold_date AS date_job_hold,
    requisition_taken_off_hold_date AS date_job_removed_hold,
    closed_date AS date_job_closed,
    recruiter_first_name || ' ' || recruiter_last_name AS recruiter_name,
    (requisition_type IN ('Evergreen', 'Child of Evergreen')) IS TRUE AS is_job_opening_evergreen,
    CASE WHEN contains(headcount_type, 'Addition') THEN 'Addition to Headcount'
         WHEN contains(headcount_type, 'Replacement') THEN 'Replacement'
         ELSE headcount_type END AS job_opening_justification,
    if(is_job_opening_evergreen, 'Evergreen', 'Parent') AS job_opening_type
FROM ${latest_job_versions}
