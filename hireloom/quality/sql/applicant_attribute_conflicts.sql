-- Attributes with several values for one candidate.
SELECT candidate_id, name AS attribute, count(DISTINCT value) AS distinct_values,
    max(value) AS greatest_value,
    first(value ORDER BY created_date DESC, value DESC) AS latest_value
FROM (
    UNPIVOT applicants_typed
    ON first_name, last_name, email_address, mobile_phone, city, state, candidate_country_region,
        ethnicity, race, gender, are_you_a_veteran
)
WHERE candidate_id IS NOT NULL
GROUP BY ALL
HAVING distinct_values > 1
