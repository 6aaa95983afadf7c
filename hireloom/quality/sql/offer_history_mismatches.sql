-- Offers without a matching application, job or offer event in either extract.
WITH history AS MATERIALIZED (FROM applicants_typed UNION ALL FROM ${stage_applicants}),
offers AS (
    SELECT offer_id, application_id, req_number, count(*) AS revisions
    FROM ${stage_offers_with_quarantine} GROUP BY ALL
)
SELECT offer_id, o.application_id, req_number AS job_req_id, revisions,
    CASE WHEN count(h.application_id) = 0 THEN 'unknown_application'
         WHEN bool_or(h.job_req_id = req_number) IS NOT TRUE THEN 'other_job'
         WHEN bool_or(application_status IN ('Verbal Offer Extended', 'Offer Accepted',
              'Written Offer Extended', 'Written Offer Accepted')) IS NOT TRUE
         THEN 'no_offer_event' END AS problem
FROM offers o LEFT JOIN history h ON h.application_id = o.application_id
GROUP BY offer_id, o.application_id, req_number, revisions
HAVING problem IS NOT NULL
