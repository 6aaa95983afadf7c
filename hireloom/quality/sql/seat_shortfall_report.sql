-- Jobs with more openings or offers than seats.
SELECT job_req_id, number_of_openings, seats, count(application_id) AS offers,
    if(number_of_openings > seats, number_of_openings - seats, 0) AS unlisted_openings,
    if(offers > seats, offers - seats, 0) AS unseated_offers
FROM ${listed_jobs} LEFT JOIN ${offer_holders} USING (job_req_id)
WHERE job_req_id IS NOT NULL
GROUP BY job_req_id, number_of_openings, seats
HAVING unlisted_openings > 0 OR unseated_offers > 0
