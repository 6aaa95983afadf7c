-- The size of each raw table.
SELECT table_name, count(*)::INTEGER AS column_count, row_count,
    sum(non_null)::BIGINT AS filled_cells
FROM ${column_profile} GROUP BY ALL
