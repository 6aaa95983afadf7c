-- The sizes of the staged extracts, and of the mart that is built on them.
WITH applicants_typed AS MATERIALIZED ${stage_applicants}, jobs_typed AS MATERIALIZED ${stage_jobs}
SELECT * FROM ${mart_full_refresh}
UNION ALL
SELECT table_name, count(*)::INTEGER, max(row_count), sum(non_null)::BIGINT, NULL
FROM ${stage_declared_schema} GROUP BY table_name
