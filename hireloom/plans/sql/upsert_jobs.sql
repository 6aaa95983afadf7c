-- The latest stored and incoming version of each job, and which of them stays.
WITH stored AS (FROM ${latest_job_versions} WHERE job_req_id IS NOT NULL),
incoming AS (
    WITH jobs_typed AS ${stage_jobs} FROM ${latest_job_versions} WHERE job_req_id IS NOT NULL
),
equal AS (
    SELECT * EXCLUDE global_nickname FROM stored
    INTERSECT SELECT * EXCLUDE global_nickname FROM incoming
),
actions AS (
    SELECT job_req_id,
        CASE WHEN s.job_req_id IS NULL THEN 'inserted'
             WHEN i.job_req_id IS NULL THEN 'untouched'
             WHEN ifnull(i.approved_date, '-infinity') < s.approved_date THEN 'stale'
             WHEN s.job_req_id IN (SELECT job_req_id FROM equal) THEN 'unchanged'
             ELSE 'updated' END AS merge_action
    FROM stored s FULL JOIN incoming i USING (job_req_id)
)
FROM incoming JOIN actions USING (job_req_id) WHERE merge_action IN ('inserted', 'updated')
UNION ALL
FROM stored JOIN actions USING (job_req_id) WHERE merge_action NOT IN ('inserted', 'updated')
