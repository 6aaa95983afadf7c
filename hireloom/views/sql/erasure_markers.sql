-- Events with an erasure marker anywhere in their personal columns.
SELECT application_id, application_status, created_date,
    ${row_is_anonymized} IS TRUE AS is_anonymized
FROM applicants_typed
WHERE concat_ws(' ', first_name, last_name, mobile_phone, email_address) ILIKE '%anonymized%'
