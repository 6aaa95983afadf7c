-- Events at a live status that ranks at or above an accepted offer.
WITH alignment AS ${status_alignment}
SELECT application_id, application_status, created_date FROM applicants_typed
WHERE application_status IN (
    SELECT a.ats_application_status FROM alignment a
    JOIN alignment accepted ON a.application_status_rank >= accepted.application_status_rank
    WHERE accepted.ats_application_status = 'Offer Accepted'
        AND a.application_disposition_type IS NULL)
