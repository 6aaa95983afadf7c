-- Raw columns without a value.
SELECT table_name, header, non_null, row_count, non_null = 0 AS fits
FROM ${column_profile} JOIN ${raw_columns} USING (table_name, position)
