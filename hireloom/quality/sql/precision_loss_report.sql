-- Values that differ from what their declared type keeps of them.
SELECT table_name, header AS column_name,
    CASE WHEN data_type = 'date' THEN if(default_time::TIME > TIME '00:00:00', 'clock_time', NULL)
         WHEN data_type <> 'bigint' OR as_bigint IS NULL THEN NULL
         WHEN trim(split_part(value, '.', 2), '0') <> '' THEN 'fraction'
         WHEN ltrim(split_part(value, '.', 1), '+-') <> abs(as_bigint)::VARCHAR
         THEN 'leading_zeros' END AS loss,
    sum(n)::BIGINT AS affected_rows, min(value) AS example
FROM ${declared_types} JOIN ${raw_values} USING (table_name, header)
WHERE loss IS NOT NULL
GROUP BY ALL
