-- Every offer in its declared types, with the columns that did not convert.
WITH offers AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM offers_untyped),
cells AS (
    SELECT row_id, position, header, value, as_bigint, as_double, as_boolean, any_time,
        default_time::DATE AS as_date,
        CASE data_type WHEN 'bigint' THEN as_bigint IS NULL WHEN 'double' THEN as_double IS NULL
             WHEN 'boolean' THEN as_boolean IS NULL WHEN 'date' THEN default_time IS NULL
             WHEN 'timestamp_ntz' THEN any_time IS NULL END AS is_bad
    FROM (UNPIVOT offers ON COLUMNS(* EXCLUDE row_id) INTO NAME header VALUE value)
    JOIN ${raw_values} USING (header, value)
    JOIN ${declared_types} USING (table_name, header)
    WHERE table_name = 'offers_untyped'
)
SELECT
    max(as_bigint) FILTER (header = 'offer_id') AS offer_id,
    max(as_bigint) FILTER (header = 'application_id') AS application_id,
    max(as_bigint) FILTER (header = 'req_number') AS req_number,
    max(as_double) FILTER (header = 'base_salary_annual') AS base_salary_annual,
    max(as_double) FILTER (header = 'bonus_pc') AS bonus_pc,
    max(as_boolean) FILTER (header = 'relocation_and_visa') AS relocation_and_visa,
    max(as_boolean) FILTER (header = 'is_counter_offer') AS is_counter_offer,
    max(as_boolean) FILTER (header = 'remote_flag') AS remote_flag,
    max(as_bigint) FILTER (header = 'total_number_of_revisions') AS total_number_of_revisions,
    max(any_time) FILTER (header = 'sent_at_local') AS sent_at_local,
    max(any_time) FILTER (header = 'hr_approved_on') AS hr_approved_on,
    max(any_time) FILTER (header = 'candidates_reply_time') AS candidates_reply_time,
    max(as_date) FILTER (header = 'proposed_start_date') AS proposed_start_date,
    max(as_double) FILTER (header = 'sign_on_amount') AS sign_on_amount,
    max(as_date) FILTER (header = 'expiry_date') AS expiry_date,
    nd_approver, notes, notes_2, col_19, 'Acme' AS global_nickname,
    string_agg(header, ',' ORDER BY position) FILTER (is_bad) AS bad_columns
FROM offers LEFT JOIN cells USING (row_id)
GROUP BY row_id, nd_approver, notes, notes_2, col_19
