-- Events per date key.
SELECT strftime(created_date, '%Y%m%d')::BIGINT AS date_key, count(*) AS events
FROM applicants_typed GROUP BY ALL
