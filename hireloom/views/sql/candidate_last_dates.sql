-- The latest dates of each candidate.
SELECT candidate_id, max(application_date) AS last_applied, max(created_date) AS last_event,
    max(hired_on) AS hired
FROM applicants_typed GROUP BY candidate_id
