-- Open jobs by business unit and net age at the end of 2024.
SELECT business_unit, count(*) AS open_jobs,
    count(*) FILTER (net <= 30) AS days_0_30,
    count(*) FILTER (net BETWEEN 31 AND 60) AS days_31_60,
    count(*) FILTER (net BETWEEN 61 AND 90) AS days_61_90,
    count(*) FILTER (net BETWEEN 91 AND 120) AS days_91_120,
    count(*) FILTER (net > 120) AS days_121_plus,
    avg(net) AS mean_net_days
FROM (
    SELECT *, DATE '2024-12-31' - date_job_opened
        - ifnull(date_job_removed_hold - date_job_hold, 0) AS net
    FROM ${job_attributes}
)
WHERE is_open AND job_req_id IS NOT NULL AND net IS NOT NULL
GROUP BY business_unit
