-- Events of applications without an anonymized row.
SELECT application_id, application_status, created_date FROM applicants_typed
ANTI JOIN (FROM applicants_typed WHERE ${row_is_anonymized}) USING (application_id)
