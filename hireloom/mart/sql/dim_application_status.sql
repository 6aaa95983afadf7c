-- The alignment sheet with its keys.
SELECT md5(application_step_name || '|' || ats_application_status || '|Acme')
        AS application_status_key,
    customer_key, application_step_name AS application_step,
    ats_application_status AS application_status, NULL::VARCHAR AS application_status_group_name,
    application_status_rank AS application_status_sort_order
FROM ${status_alignment}, ${tenant_keys}
