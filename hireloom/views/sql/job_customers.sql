-- Each job with each of the tenant's keys.
SELECT job_req_id, customer_key FROM ${latest_job_versions}, ${tenant_keys}
