-- Jobs per life-cycle event.
SELECT event_name, event_key, count(date_actual) AS jobs
FROM ${dim_job_event} LEFT JOIN ${job_life_events} USING (event_name) GROUP BY ALL
