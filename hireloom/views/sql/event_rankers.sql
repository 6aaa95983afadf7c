-- Events with the highest live rank of their current status.
SELECT application_id, application_status, created_date,
    (SELECT max(application_status_rank) FROM ${status_alignment}
     WHERE ats_application_status = application_current_status
        AND application_disposition_type IS NULL) AS application_status_ranker
FROM applicants_typed
