-- The alignment sheet with its ranks as numbers; a rank that is no number is no rank.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(application_status_rank, '[+-]?\d{1,18}(\.\d+)?')
         THEN application_status_rank::DECIMAL(38, 18)::BIGINT END AS application_status_rank
)
FROM application_status_alignment_untyped
