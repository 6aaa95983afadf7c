-- The history rows that share a survivor's id and application date.
SELECT * FROM applicants_typed
SEMI JOIN ${dedupe_applications} USING (application_id, application_date)
