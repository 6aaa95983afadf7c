-- Every column of every raw table.
SELECT DISTINCT table_name, ordinal_position::INTEGER AS position, column_name AS header
FROM information_schema.columns
WHERE table_name ILIKE '%untyped'
