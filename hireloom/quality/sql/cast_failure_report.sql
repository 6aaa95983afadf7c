-- The values of each declared column that do not convert.
WITH judged AS (
    SELECT table_name, header, value, n,
        CASE WHEN data_type IN ('bigint', 'double') THEN as_double IS NULL
             WHEN data_type = 'boolean' THEN as_boolean IS NULL
             WHEN data_type = 'date' THEN default_time IS NULL
             WHEN table_name = 'offers_untyped' THEN any_time IS NULL
             ELSE ifnull(default_time, ampm_time) IS NULL END AS fails
    FROM ${declared_types} LEFT JOIN ${raw_values} USING (table_name, header)
    WHERE data_type <> 'string'
)
SELECT table_name, header AS column_name, ifnull(sum(n), 0)::BIGINT AS non_null,
    ifnull(sum(n) FILTER (fails), 0)::BIGINT AS failures,
    first(value ORDER BY n DESC, value) FILTER (fails) AS commonest_failure
FROM judged GROUP BY ALL
