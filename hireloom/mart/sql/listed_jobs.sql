-- The latest version of each job, with as many seats as the seat inventory lists.
SELECT * REPLACE (least(seats, 1000) AS seats) FROM ${job_attributes}
