-- The size of the table `stored`, which the enclosing statement defines.
SELECT
    (SELECT len([*COLUMNS(*)]) FROM (SELECT count(COLUMNS(*)) FROM stored))::INTEGER
        AS column_count,
    (SELECT count(*) FROM stored) AS row_count,
    (SELECT list_sum([*COLUMNS(*)]) FROM (SELECT count(COLUMNS(*)) FROM stored))::BIGINT
        AS filled_cells,
    (SELECT count(DISTINCT #1) FROM (SELECT COLUMNS('_key$') FROM stored)) AS distinct_keys
