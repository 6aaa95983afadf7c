-- The application fact rebuilt in full on the merged extracts, compared with the stored one.
WITH old_fact AS MATERIALIZED ${fact_applications},
merged_events AS MATERIALIZED ${merge_application_history},
merged_jobs AS MATERIALIZED (FROM jobs_typed UNION ALL FROM ${stage_jobs}),
new_fact AS MATERIALIZED (
    WITH applicants_typed AS (FROM merged_events), jobs_typed AS (FROM merged_jobs)
    FROM ${fact_applications}
)
SELECT *, 'inserted' AS change_kind FROM new_fact ANTI JOIN old_fact USING (application_id)
UNION ALL SELECT *, 'deleted' FROM old_fact ANTI JOIN new_fact USING (application_id)
UNION ALL SELECT *, 'unchanged' FROM (FROM new_fact INTERSECT FROM old_fact)
UNION ALL SELECT *, 'updated' FROM (FROM new_fact EXCEPT FROM old_fact)
    SEMI JOIN old_fact USING (application_id)
