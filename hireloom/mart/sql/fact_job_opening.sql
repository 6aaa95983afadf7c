-- Seats and their claims in the declared columns.
WITH seats AS (
    SELECT j.*, application_id AS application, candidate_id AS candidate,
        j.job_req_id || '|Seat-' || seat_number AS seat
    FROM ${dedupe_jobs} j JOIN ${seat_claims} s ON s.job_req_id IS NOT DISTINCT FROM j.job_req_id
    WHERE seat_number <= 1000
)
SELECT md5(seat || '|Acme') AS job_inventory_key, customer_key,
    md5(job_req_id || '|Acme') AS job_req_key, job_req_id::VARCHAR AS job_req_id,
    NULL::VARCHAR AS job_id_opening_replaced, seat AS job_opening_id,
    NULL::VARCHAR AS job_position_id,
    md5(recruiter_name || '|Acme') AS recruiter_key, md5(recruiter_name) AS recruiter_id,
    recruiter_name,
    md5(application || '|Acme') AS application_key, md5(application::VARCHAR) AS application_id,
    md5(candidate || '|Acme') AS applicant_key, md5(candidate::VARCHAR) AS applicant_id,
    is_job_opening_evergreen, job_opening_justification, NULL::VARCHAR AS job_opening_posting_type,
    replacement_or_redeployment_for_please_add_employee_name
        AS job_opening_replacement_for_employee_name,
    job_opening_type, job_req_status AS job_opening_status, DATE '2024-12-31' AS snapshot
FROM seats, ${tenant_keys}
