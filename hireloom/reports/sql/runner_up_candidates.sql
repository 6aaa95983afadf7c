-- For each open job, every suitable candidate, cut to the three most recently interviewed.
WITH jobs AS ${job_attributes},
applications AS (
    FROM ${application_milestones} LEFT JOIN jobs USING (job_req_id) WHERE candidate_id IS NOT NULL
),
suitable AS (
    SELECT j.job_req_id, a.candidate_id, max(a.date_hm_interview) AS last_interview
    FROM jobs j JOIN applications a USING (job_title)
    WHERE j.is_open AND j.job_req_id IS NOT NULL AND a.date_hm_interview IS NOT NULL
        AND NOT EXISTS (
            FROM applications other
            WHERE other.candidate_id = a.candidate_id
                AND (other.job_req_id = j.job_req_id OR other.date_hire IS NOT NULL))
    GROUP BY ALL
)
SELECT job_req_id,
    (row_number() OVER (
        PARTITION BY job_req_id ORDER BY last_interview DESC, candidate_id))::INTEGER AS place,
    candidate_id, last_interview
FROM suitable
QUALIFY place <= 3
