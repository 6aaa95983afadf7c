-- The open jobs at the end of 2024.
SELECT DATE '2024-12-31' AS snapshot, job_req_id, seats FROM ${job_attributes} WHERE is_open
