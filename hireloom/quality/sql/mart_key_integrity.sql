-- How many dimension rows each key of each fact row finds.
WITH facts AS (
    SELECT 'fact_applications' AS fact_name, * FROM ${fact_applications}
    UNION ALL BY NAME SELECT 'fact_job_opening' AS fact_name, * FROM ${fact_job_opening}
    UNION ALL BY NAME SELECT 'fact_job_requisition_transactions' AS fact_name, *
    FROM ${fact_job_requisition_transactions}
    UNION ALL BY NAME SELECT 'fact_recruitment_transactions' AS fact_name, *
    FROM ${fact_recruitment_transactions}
),
used AS (
    SELECT fact_name, key_column, key, true AS is_row
    FROM facts UNPIVOT INCLUDE NULLS (key FOR key_column IN (
        applicant_key, job_req_key, recruiter_key, application_status_key, event_key))
),
defined AS (
    SELECT 'applicant_key' AS key_column, applicant_key AS key FROM ${dim_applicant}
    UNION ALL SELECT 'job_req_key', job_req_key FROM ${dim_job_requisition}
    UNION ALL SELECT 'recruiter_key', recruiter_key FROM ${dim_recruiter}
    UNION ALL SELECT 'application_status_key', application_status_key FROM ${dim_application_status}
    UNION ALL SELECT 'event_key', event_key FROM ${dim_job_event}
),
links AS (
    SELECT fact_name, unnest(keys) AS key_column FROM (VALUES
        ('fact_applications', ['applicant_key', 'job_req_key']),
        ('fact_job_opening', ['applicant_key', 'job_req_key', 'recruiter_key']),
        ('fact_job_requisition_transactions', ['job_req_key', 'recruiter_key', 'event_key']),
        ('fact_recruitment_transactions',
            ['applicant_key', 'job_req_key', 'recruiter_key', 'application_status_key'])
    ) AS declared(fact_name, keys)
)
SELECT fact_name, key_column, count(is_row) AS fact_rows, count(is_row) - count(key) AS null_keys,
    count(key) - count(found) AS unmatched, count(*) FILTER (found > 1) AS ambiguous
FROM links
LEFT JOIN used USING (fact_name, key_column)
LEFT JOIN (SELECT *, count(*) AS found FROM defined GROUP BY ALL) USING (key_column, key)
GROUP BY ALL
