-- One row per seat of each job.
SELECT job_req_id, unnest(generate_series(1, seats)) AS seat_number FROM ${job_attributes}
