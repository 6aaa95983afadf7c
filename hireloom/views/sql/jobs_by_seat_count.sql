-- Jobs per number of seats.
SELECT size AS seats, count(j.seats) AS jobs
FROM (SELECT unnest(generate_series(1, max(seats))) AS size FROM ${job_attributes})
LEFT JOIN ${job_attributes} j ON j.seats = size GROUP BY size
