-- Seats and filled seats at each level of the organisation.
SELECT CASE grouping(division, business_unit, department) WHEN 0 THEN 'department'
            WHEN 1 THEN 'business_unit' WHEN 3 THEN 'division' ELSE 'total' END AS grain,
    division, business_unit, department, count(DISTINCT job_req_id) AS jobs, count(*) AS seats,
    count(application_id) AS filled_seats, count(application_id) / count(*) AS fill_rate
FROM ${seat_fill_per_application} JOIN ${latest_job_versions} USING (job_req_id)
GROUP BY ROLLUP (division, business_unit, department)
HAVING count(*) > 0
