-- Per job, survivors whose last event ranks at or above an accepted offer.
WITH alignment AS ${status_alignment}
SELECT job_req_id, count(*) AS total_offer_accepts
FROM ${dedupe_applications} s
JOIN alignment a ON a.ats_application_status = s.application_status
WHERE a.application_disposition_type IS NULL AND a.application_status_rank >= (
    SELECT max(application_status_rank) FILTER (ats_application_status = 'Offer Accepted')
    FROM alignment)
GROUP BY job_req_id
