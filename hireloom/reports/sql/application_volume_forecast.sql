-- The least-squares line through 104 weekly counts per source, eight weeks on.
WITH applications AS (
    SELECT max(source) AS source, floor((min(application_date) - DATE '2023-01-02') / 7) AS week
    FROM applicants_typed WHERE application_id IS NOT NULL
    GROUP BY application_id HAVING week BETWEEN 0 AND 103
),
weekly AS (
    SELECT source, range AS x, count(*) FILTER (week = range) AS y
    FROM applications, range(104) GROUP BY ALL
),
trends AS (
    SELECT source, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, sum(y) AS total
    FROM weekly GROUP BY source
)
SELECT source, DATE '2023-01-02' + 7 * range::INTEGER AS week_start,
    greatest(intercept + slope * range, 0) AS forecast, total::BIGINT AS training_applications
FROM trends, range(104, 112)
