-- Each offer's reply time, and the kind of format that read it.
SELECT offer_id, candidates_reply_time AS raw_value,
    coalesce(default_time, minute_time) AS reply_time,
    CASE WHEN candidates_reply_time IS NULL THEN 'missing'
         WHEN default_time IS NOT NULL THEN 'default'
         WHEN minute_time IS NOT NULL THEN 'fallback' ELSE 'unparsed' END AS outcome
FROM offers_untyped
LEFT JOIN ${raw_values} ON header = 'candidates_reply_time' AND value = candidates_reply_time
