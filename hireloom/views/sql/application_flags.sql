-- What holds for any row of each application.
SELECT application_id, bool_or(is_internal = 'Yes') IS TRUE AS is_internal,
    bool_or(application_status IN ('Verbal Offer Extended', 'Offer Accepted',
        'Written Offer Extended', 'Written Offer Accepted')) IS TRUE AS had_offer,
    bool_or(${row_is_anonymized}) IS TRUE AS is_anonymized
FROM applicants_typed GROUP BY application_id
