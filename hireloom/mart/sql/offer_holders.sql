-- The survivors that have an offer out or accepted.
SELECT * FROM ${dedupe_applications}
WHERE application_id IS NOT NULL AND application_status_name IN (
    'Verbal Offer Extended', 'Offer Accepted', 'Written Offer Extended', 'Written Offer Accepted')
