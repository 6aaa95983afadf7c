-- Each seat with the offer holder that takes it, newest first.
SELECT job_req_id, seat_number::INTEGER AS seat_number, application_id, candidate_id,
    application_date AS fill_date
FROM ${job_seats}
LEFT JOIN (
    SELECT *, row_number() OVER (
        PARTITION BY job_req_id ORDER BY application_date DESC, application_id DESC) AS seat_number
    FROM ${offer_holders}
) USING (job_req_id, seat_number)
WHERE job_req_id IS NOT NULL AND seat_number <= 1000
