-- Events in the history of a survivor.
SELECT application_id, application_status, created_date FROM ${survivor_histories}
