-- The columns stored for the raw tables in `column_types`, which the enclosing statement defines.
WITH numbered AS (
    SELECT table_name, position, header, data_type, row_count, non_null,
        CASE data_type WHEN 'boolean' THEN as_boolean::DOUBLE WHEN 'bigint' THEN as_bigint
             WHEN 'double' THEN as_double WHEN 'date' THEN epoch(default_time::DATE)
             WHEN 'timestamp_ntz' THEN epoch(any_time) END AS number
    FROM column_types
    JOIN ${column_profile} USING (table_name, position)
    LEFT JOIN ${raw_values} USING (table_name, header)
)
SELECT replace(table_name, 'untyped', 'typed') AS table_name, position, header AS column_name,
    data_type, row_count, non_null, min(number) AS low, max(number) AS high
FROM numbered GROUP BY ALL
UNION ALL
SELECT replace(table_name, 'untyped', 'typed'), max(position) + 1, 'global_nickname',
    'string', row_count, row_count, NULL, NULL
FROM numbered GROUP BY table_name, row_count
