-- The history, blanked wherever a row is marked or shares an id with one that is.
WITH marked AS (FROM applicants_typed WHERE ${row_is_anonymized}),
judged AS (
    SELECT *, (${row_is_anonymized}
        OR candidate_id IN (SELECT candidate_id FROM marked)
        OR application_id IN (SELECT application_id FROM marked)) IS TRUE AS erased
    FROM applicants_typed
)
SELECT * REPLACE (
    if(erased, 'Anonymized', first_name) AS first_name,
    if(erased, 'Anonymized', last_name) AS last_name,
    if(erased, 'Anonymized', mobile_phone) AS mobile_phone,
    if(erased, 'Anonymized', email_address) AS email_address
)
FROM judged
