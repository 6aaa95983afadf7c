-- Everything each candidate can reach through shared emails and phones.
WITH RECURSIVE contacts AS (
    SELECT candidate_id,
        translate(trim(email_address, ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM applicants_typed WHERE contains(contact, '@') AND NOT contains(contact, 'anonymized')
    UNION
    SELECT candidate_id, regexp_replace(mobile_phone, '[^0-9]', '', 'g') AS contact
    FROM applicants_typed
    WHERE length(contact) >= 7 AND trim(contact, '0') <> ''
        AND mobile_phone NOT ILIKE '%anonymized%'
),
links AS (
    SELECT DISTINCT a.candidate_id AS here, b.candidate_id AS there
    FROM contacts a JOIN contacts b USING (contact) WHERE here <> there
),
reach(candidate_id, here) AS (
    SELECT candidate_id, candidate_id FROM applicants_typed WHERE candidate_id IS NOT NULL
    UNION
    SELECT candidate_id, there FROM reach JOIN links USING (here)
)
SELECT candidate_id, min(here) AS cluster_id, count(DISTINCT here) AS cluster_size
FROM reach GROUP BY candidate_id
