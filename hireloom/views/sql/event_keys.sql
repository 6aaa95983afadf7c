-- Events with their mart keys.
SELECT application_id, application_status, created_date,
    md5(application_id || '|Acme') AS application_key, md5(candidate_id || '|Acme') AS applicant_key
FROM applicants_typed
