-- Moves between statuses.
SELECT application_status, next_status, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY application_status) AS share,
    avg(days_in_status) AS mean_days
FROM ${application_status_intervals}
WHERE next_status IS NOT NULL
GROUP BY application_status, next_status
