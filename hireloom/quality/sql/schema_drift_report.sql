-- The declared and the inferred type of each column of the mart's extracts.
SELECT table_name, d.header AS column_name, d.data_type AS declared_type,
    i.data_type AS inferred_type,
    CASE WHEN non_null = 0 THEN 'empty' WHEN d.data_type = i.data_type THEN 'same'
         ELSE 'drifted' END AS verdict
FROM ${declared_types} d
JOIN ${inferred_types} i USING (table_name, position)
JOIN ${column_profile} USING (table_name, position)
WHERE table_name <> 'offers_untyped'
