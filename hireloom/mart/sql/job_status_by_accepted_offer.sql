-- The usual status of each job beside the one in which only an accepted offer closes it.
SELECT job_req_id, job_req_status,
    CASE WHEN job_req_status_manual_update IN ('Pending Approval', 'Approved', 'Open', 'On Hold')
         THEN job_req_status
         WHEN date_verbal_offer_accept IS NOT NULL THEN 'Closed'
         ELSE job_req_status_manual_update END AS strict_status,
    date_verbal_offer_accept AS date_offer_accepted,
    job_req_status IS DISTINCT FROM strict_status AS differs
FROM ${dedupe_jobs} LEFT JOIN ${job_offer_summary} USING (job_req_id)
WHERE job_req_id IS NOT NULL
