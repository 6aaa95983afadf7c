-- The preferred version of each job.
SELECT * EXCLUDE preference FROM ${ranked_job_versions} WHERE preference = 1
