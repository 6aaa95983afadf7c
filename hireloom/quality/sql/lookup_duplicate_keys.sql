-- Keys with several rows in their sheet, and the rows they would add.
SELECT lookup, lookup_key, count(*) AS lookup_rows, count(DISTINCT content) > 1 AS conflicting,
    ifnull(max(u.source_rows), 0) AS source_rows,
    ifnull(max(u.source_rows), 0) * (count(*) - 1) AS extra_rows
FROM ${sheet_rows} LEFT JOIN ${keys_in_use} u USING (lookup, lookup_key)
WHERE lookup_key IS NOT NULL
GROUP BY lookup, lookup_key
HAVING count(*) > 1
