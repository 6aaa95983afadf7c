-- Every distinct non-null value of every raw column, with its rows and what it reads as.
WITH cells AS (
    SELECT 'applicants_untyped' AS table_name, * FROM (UNPIVOT applicants_untyped ON COLUMNS(*))
    UNION ALL SELECT 'jobs_untyped', * FROM (UNPIVOT jobs_untyped ON COLUMNS(*))
    UNION ALL SELECT 'offers_untyped', * FROM (UNPIVOT offers_untyped ON COLUMNS(*))
    UNION ALL SELECT 'country_untyped', * FROM (UNPIVOT country_untyped ON COLUMNS(*))
    UNION ALL SELECT 'state_untyped', * FROM (UNPIVOT state_untyped ON COLUMNS(*))
    UNION ALL SELECT 'recruiters_untyped', * FROM (UNPIVOT recruiters_untyped ON COLUMNS(*))
    UNION ALL SELECT 'application_status_alignment_untyped', *
    FROM (UNPIVOT application_status_alignment_untyped ON COLUMNS(*))
    UNION ALL SELECT 'source_segmentation_untyped', *
    FROM (UNPIVOT source_segmentation_untyped ON COLUMNS(*))
    UNION ALL SELECT 'job_segmentation_untyped', *
    FROM (UNPIVOT job_segmentation_untyped ON COLUMNS(*))
)
SELECT
    table_name, name AS header, value, count(*) AS n,
    CASE WHEN lower(value) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
         WHEN lower(value) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END AS as_boolean,
    if(regexp_full_match(value, '[+-]?\d{1,18}(\.\d+)?'), try_cast(value AS DOUBLE), NULL)
        AS as_double,
    if(as_double IS NULL, NULL, try_cast(value AS DECIMAL(38, 18))::BIGINT) AS as_bigint,
    CASE WHEN regexp_full_match(value, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?')
         THEN try_strptime(value, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S'])
         WHEN regexp_full_match(value, '\d\d?/\d\d?/\d{4}( \d\d?:\d\d:\d\d)?')
         THEN try_strptime(value, ['%m/%d/%Y', '%m/%d/%Y %H:%M:%S']) END AS default_time,
    CASE WHEN regexp_full_match(value, '\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d [AaPp][Mm]')
         THEN try_strptime(value, '%m/%d/%Y %I:%M:%S %p') END AS ampm_time,
    CASE WHEN regexp_full_match(value, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
         THEN try_strptime(value, '%m/%d/%Y %H:%M') END AS minute_time,
    coalesce(default_time, ampm_time, minute_time) AS any_time
FROM cells
GROUP BY table_name, name, value
