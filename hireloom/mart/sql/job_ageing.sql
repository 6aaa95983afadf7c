-- Days open and on hold at the end of 2024, and their bands.
WITH bands AS (
    SELECT ['0 - 30 Days', '31 - 60 Days', '61 - 90 Days', '91 - 120 Days', '121+ Days'] AS labels
),
days AS (
    SELECT *, date_job_removed_hold - date_job_hold AS held,
        if(job_req_status = 'Open', DATE '2024-12-31' - date_job_opened, NULL) AS gross,
        gross - held AS net
    FROM ${dedupe_jobs}
)
SELECT job_req_id, job_req_status,
    date_job_created, date_job_opened, date_job_hold, date_job_removed_hold, date_job_closed,
    held AS elapsed_days_job_in_hold_status,
    gross AS elapsed_days_job_open,
    labels[1 + (gross > 30)::INT + (gross > 60)::INT + (gross > 90)::INT + (gross > 120)::INT]
        AS elapsed_days_job_open_group,
    net AS elapsed_days_job_open_less_hold,
    labels[1 + (net > 30)::INT + (net > 60)::INT + (net > 90)::INT + (net > 120)::INT]
        AS elapsed_days_job_open_less_hold_group
FROM days, bands
