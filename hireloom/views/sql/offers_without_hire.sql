-- Offer events without a hire date of their own.
SELECT application_id, application_status, created_date FROM applicants_typed
WHERE (hired_on IS NULL OR hired_on < application_date) AND application_status IN (
    'Verbal Offer Extended', 'Offer Accepted', 'Written Offer Extended', 'Written Offer Accepted')
