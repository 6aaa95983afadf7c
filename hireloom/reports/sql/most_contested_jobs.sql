-- The ten jobs of each region with the most survivors per seat.
SELECT region,
    (row_number() OVER (
        PARTITION BY region ORDER BY applications / seats DESC, applications DESC, job_req_id
    ))::INTEGER AS place,
    job_req_id, job_title, applications, seats, applications / seats AS applications_per_seat
FROM ${listed_jobs}
JOIN (SELECT job_req_id, count(*) AS applications FROM ${dedupe_applications} GROUP BY ALL)
    USING (job_req_id)
QUALIFY place <= 10
