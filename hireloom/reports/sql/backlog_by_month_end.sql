-- The live stays in force at each month end of 2023 and 2024.
WITH month_ends AS (
    SELECT last_day(DATE '2023-01-01' + to_months(range::INTEGER)) AS month_end FROM range(24)
)
SELECT month_end, application_status, count(*) AS applications,
    avg(month_end - created_date) AS mean_wait_days
FROM ${application_status_intervals}
JOIN month_ends ON created_date <= month_end AND ifnull(left_date > month_end, true)
ANTI JOIN ${status_alignment}
    ON ats_application_status = application_status AND application_disposition_type IS NOT NULL
WHERE application_status <> 'Hired'
GROUP BY ALL
