-- Life-cycle events with their keys.
SELECT md5(job_req_id || '|' || md5(event_name || '|Acme')) AS job_requisition_transaction_key,
    customer_key, md5(job_req_id || '|Acme') AS job_req_key, job_req_id::VARCHAR AS job_req_id,
    md5(recruiter_name || '|Acme') AS recruiter_key, md5(recruiter_name) AS recruiter_id,
    strftime(date_actual, '%Y%m%d')::BIGINT AS date_key, date_actual,
    md5(event_name || '|Acme') AS event_key, event_name, date_actual::TIMESTAMP AS event_datetime
FROM ${job_life_events}, ${tenant_keys}
