-- Raw columns that are boolean.
SELECT table_name, header, non_null, boolean_tokens, inferred_type = 'BOOLEAN' AS fits
FROM ${column_profile} JOIN ${infer_column_types} USING (table_name, position)
