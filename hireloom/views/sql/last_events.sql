-- The most recent event of each application.
SELECT DISTINCT ON (application_id) application_id, application_status, created_date
FROM applicants_typed ORDER BY created_date DESC, application_status DESC
