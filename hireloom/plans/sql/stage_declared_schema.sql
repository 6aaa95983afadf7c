-- The columns of the mart's eight extracts, as stored under their declared types.
WITH column_types AS (FROM ${declared_types} WHERE table_name <> 'offers_untyped')
SELECT * FROM ${typed_column_summary}
