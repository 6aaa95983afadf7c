-- Events per status and band of days since applying.
SELECT application_status,
    CASE WHEN days > 120 THEN '121+ Days' WHEN days > 90 THEN '91 - 120 Days'
         WHEN days > 60 THEN '61 - 90 Days' WHEN days > 30 THEN '31 - 60 Days'
         WHEN days IS NOT NULL THEN '0 - 30 Days' END AS band,
    count(*) AS events
FROM (SELECT application_status, created_date - application_date AS days FROM applicants_typed)
GROUP BY ALL
