-- The columns of all raw tables, as stored under inferred types.
WITH column_types AS ${inferred_types}
SELECT * FROM ${typed_column_summary}
