-- Raw columns of 12-hour times.
SELECT table_name, header, non_null, ampm_times, inferred_type = 'TIMESTAMP_TYPE2' AS fits
FROM ${column_profile} JOIN ${infer_column_types} USING (table_name, position)
