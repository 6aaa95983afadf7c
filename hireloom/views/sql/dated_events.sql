-- Events of dated applications.
SELECT application_id, application_status, created_date FROM applicants_typed
WHERE application_date IS NOT NULL
