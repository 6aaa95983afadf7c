-- The longest value of each staged text column, and its rows over 250 code points.
WITH cells AS (
    SELECT 'applicants_typed' AS table_name, name AS column_name, value
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM applicants_typed) ON COLUMNS(*))
    UNION ALL
    SELECT 'jobs_typed', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM jobs_typed) ON COLUMNS(*))
)
SELECT table_name, column_name, max(length(value))::INTEGER AS max_length,
    count(*) FILTER (length(value) > 250) AS over_limit, over_limit = 0 AS fits
FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('applicants_typed', 'jobs_typed') AND data_type = 'VARCHAR'
GROUP BY table_name, column_name
