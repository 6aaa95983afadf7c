-- Raw columns that are numeric.
SELECT table_name, header, non_null, numbers, with_dot, inferred_type IN ('NUMBER', 'FLOAT') AS fits
FROM ${column_profile} JOIN ${infer_column_types} USING (table_name, position)
