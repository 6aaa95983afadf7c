-- The recruiters of current jobs, with their greatest team.
SELECT md5(recruiter_name || '|Acme') AS recruiter_key, md5(recruiter_name) AS recruiter_id,
    (SELECT max(customer_key) FROM ${tenant_keys}) AS customer_key,
    recruiter_name, NULL::VARCHAR AS recruiter_email, max(recruitment_team) AS recruitment_team
FROM ${job_attributes} LEFT JOIN recruiters_untyped USING (recruiter_name)
WHERE recruiter_name IS NOT NULL
GROUP BY recruiter_name
