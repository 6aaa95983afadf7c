-- The size of each dimension and fact.
(WITH stored AS MATERIALIZED ${dim_applicant}
 SELECT 'dim_applicant' AS table_name, * FROM ${table_summary})
UNION ALL
(WITH stored AS MATERIALIZED ${dim_application_status}
 SELECT 'dim_application_status' AS table_name, * FROM ${table_summary})
UNION ALL
(WITH stored AS MATERIALIZED ${dim_job_event}
 SELECT 'dim_job_event' AS table_name, * FROM ${table_summary})
UNION ALL
(WITH stored AS MATERIALIZED ${dim_job_requisition}
 SELECT 'dim_job_requisition' AS table_name, * FROM ${table_summary})
UNION ALL
(WITH stored AS MATERIALIZED ${dim_recruiter}
 SELECT 'dim_recruiter' AS table_name, * FROM ${table_summary})
UNION ALL
(WITH stored AS MATERIALIZED ${fact_applications}
 SELECT 'fact_applications' AS table_name, * FROM ${table_summary})
UNION ALL
(WITH stored AS MATERIALIZED ${fact_job_requisition_transactions}
 SELECT 'fact_job_requisition_transactions' AS table_name, * FROM ${table_summary})
UNION ALL
(WITH stored AS MATERIALIZED ${fact_recruitment_transactions}
 SELECT 'fact_recruitment_transactions' AS table_name, * FROM ${table_summary})
UNION ALL
(WITH stored AS MATERIALIZED ${fact_job_opening}
 SELECT 'fact_job_opening' AS table_name, * FROM ${table_summary})
