-- The first type that all values of a raw column fit.
SELECT table_name, position, header,
    CASE WHEN count(value) = 0 THEN 'VARCHAR'
         WHEN count(as_boolean) = count(value)
              AND bool_or(value IN ('true', 'True', 'TRUE', 'false', 'False', 'FALSE'))
         THEN 'BOOLEAN'
         WHEN count(as_double) = count(value)
         THEN if(sum(n) FILTER (contains(value, '.')) > 1, 'FLOAT', 'NUMBER')
         WHEN count(default_time) = count(value)
         THEN if(sum(n) FILTER (contains(value, ':')) > 1, 'TIMESTAMP', 'DATE')
         WHEN count(ampm_time) = count(value) THEN 'TIMESTAMP_TYPE2'
         ELSE 'VARCHAR' END AS inferred_type
FROM ${raw_columns}
LEFT JOIN ${raw_values} USING (table_name, header)
GROUP BY table_name, position, header
