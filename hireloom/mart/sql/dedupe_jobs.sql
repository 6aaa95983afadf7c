-- The latest version of each job, with its derived attributes and reported status.
SELECT *, coalesce(
    MAP {'Pending Approval': 'Pending', 'Approved': 'Open', 'Open': 'Open', 'On Hold': 'Hold'}
        [job_req_status_manual_update],
    (SELECT max('Closed') FROM applicants_typed a WHERE a.job_req_id = j.job_req_id),
    job_req_status_manual_update
) AS job_req_status
FROM ${job_attributes} j
