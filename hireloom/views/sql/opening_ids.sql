-- The id of each seat.
SELECT *, job_req_id || '|Seat-' || seat_number AS job_opening_id FROM ${job_seats}
