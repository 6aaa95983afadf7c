-- The state of every job on every day of 2023 and 2024, counted per region.
WITH states AS (
    SELECT DATE '2023-01-01' + range::INTEGER AS calendar_date, region, seats,
        date_job_opened <= calendar_date AND ifnull(date_job_closed > calendar_date, true)
            AS active,
        (date_job_hold <= calendar_date AND ifnull(date_job_removed_hold > calendar_date, true))
            IS TRUE AS held
    FROM ${listed_jobs}, range(731)
    WHERE job_req_id IS NOT NULL
)
SELECT calendar_date, region, count(*) FILTER (active AND NOT held) AS open_jobs,
    count(*) FILTER (active AND held) AS held_jobs,
    sum(if(active AND NOT held, seats, 0))::BIGINT AS open_seats
FROM states GROUP BY ALL
