-- The type in which each raw column is stored when types are inferred.
SELECT table_name, position, header,
    CASE inferred_type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
         WHEN 'NUMBER' THEN 'bigint' WHEN 'FLOAT' THEN 'double' WHEN 'DATE' THEN 'date'
         ELSE 'timestamp_ntz' END AS data_type
FROM ${infer_column_types}
