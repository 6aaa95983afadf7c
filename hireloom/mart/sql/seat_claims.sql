-- Each seat with the history row of an offer holder that takes it, newest first.
SELECT job_req_id, seat_number, application_id, candidate_id
FROM ${job_seats}
LEFT JOIN (
    SELECT *, row_number() OVER (
        PARTITION BY job_req_id
        ORDER BY application_date DESC, application_id DESC, candidate_id DESC) AS seat_number
    FROM applicants_typed SEMI JOIN ${offer_holders} USING (application_id, application_date)
) USING (job_req_id, seat_number)
