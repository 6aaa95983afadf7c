-- Every event.
SELECT application_id, application_status, created_date FROM applicants_typed
