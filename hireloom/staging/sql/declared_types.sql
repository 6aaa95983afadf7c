-- The declared type of each raw column.
SELECT table_name, position, header,
    CASE WHEN header IN ('approved_date', 'sent_at_local', 'hr_approved_on',
              'candidates_reply_time')
         THEN 'timestamp_ntz'
         WHEN suffix(header, '_date') OR header IN ('date_created', 'hired_on') THEN 'date'
         WHEN suffix(header, '_id') OR header IN ('number_of_openings', 'display_order',
              'application_status_rank', 'req_number', 'total_number_of_revisions') THEN 'bigint'
         WHEN header IN ('base_salary_annual', 'bonus_pc', 'sign_on_amount') THEN 'double'
         WHEN header IN ('relocation_and_visa', 'is_counter_offer', 'remote_flag') THEN 'boolean'
         ELSE 'string' END AS data_type
FROM ${raw_columns}
