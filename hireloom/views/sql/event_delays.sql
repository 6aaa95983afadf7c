-- Events with the days since applying.
SELECT application_id, application_status, created_date,
    created_date - application_date AS days_since_applying
FROM applicants_typed
