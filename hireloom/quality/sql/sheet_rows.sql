-- Every row of the six hand-kept sheets, with its key.
SELECT 'status' AS lookup, ats_application_status AS lookup_key, [*COLUMNS(*)] AS content
FROM application_status_alignment_untyped
UNION ALL SELECT 'source', ats_source_details, [*COLUMNS(*)] FROM source_segmentation_untyped
UNION ALL SELECT 'title', job_title, [*COLUMNS(*)] FROM job_segmentation_untyped
UNION ALL SELECT 'state', state_province_other, [*COLUMNS(*)] FROM state_untyped
UNION ALL SELECT 'country', job_location_country, [*COLUMNS(*)] FROM country_untyped
UNION ALL SELECT 'recruiter', recruiter_name, [*COLUMNS(*)] FROM recruiters_untyped
