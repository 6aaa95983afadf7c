-- The greatest value of each attribute per candidate.
SELECT candidate_id::VARCHAR AS applicant_id, md5(candidate_id || '|Acme') AS applicant_key,
    NULL::VARCHAR AS crm_applicant_id,
    (SELECT max(customer_key) FROM ${tenant_keys}) AS customer_key,
    max(COLUMNS('^applicant_'))
FROM (
    SELECT candidate_id, first_name || ' ' || last_name AS applicant_name,
        email_address AS applicant_email_address, mobile_phone AS applicant_phone,
        city AS applicant_city, state AS applicant_state,
        candidate_country_region AS applicant_country, ethnicity AS applicant_ethnicity,
        race AS applicant_race, gender AS applicant_gender,
        are_you_a_veteran AS applicant_veteran_status,
        MAP {'Yes': 'Disabled', 'No': 'Not Disabled'}[disability_status]
            AS applicant_disability_status
    FROM applicants_typed
)
GROUP BY candidate_id
