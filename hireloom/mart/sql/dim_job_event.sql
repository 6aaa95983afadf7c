-- The life-cycle events of a job.
SELECT md5(event_name || '|Acme') AS event_key, event_name
FROM unnest(['Job Created', 'Job Opened', 'Job Closed', 'Job Cancelled', 'Job On Hold'])
    AS events(event_name)
