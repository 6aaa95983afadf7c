-- Survivors per job.
SELECT job_req_id, count(*) AS survivors, count(*) / sum(count(*)) OVER () AS share
FROM ${dedupe_applications} GROUP BY job_req_id
