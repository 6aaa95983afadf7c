-- Raw columns of dates or 24-hour times.
SELECT table_name, header, non_null, default_times, with_colon,
    inferred_type IN ('DATE', 'TIMESTAMP') AS fits
FROM ${column_profile} JOIN ${infer_column_types} USING (table_name, position)
