-- Every hire's path through their referrers.
WITH RECURSIVE hires AS (
    SELECT candidate_id, hired_on AS hire_date, max(first_name || ' ' || last_name) AS name,
        max(if_employee_referral_provide_name) AS referral
    FROM applicants_typed WHERE candidate_id IS NOT NULL AND hired_on IS NOT NULL
    GROUP BY candidate_id, hired_on
    QUALIFY hired_on = min(hired_on) OVER (PARTITION BY candidate_id)
),
referred AS (
    SELECT h.candidate_id, h.hire_date,
        first(r.candidate_id ORDER BY r.hire_date DESC, r.candidate_id DESC) AS referrer_id
    FROM hires h LEFT JOIN hires r ON r.name = h.referral AND r.hire_date < h.hire_date
    GROUP BY ALL
),
paths(candidate_id, ancestor, steps) AS (
    SELECT candidate_id, candidate_id, 0 FROM referred
    UNION ALL
    SELECT p.candidate_id, referrer_id, steps + 1
    FROM paths p JOIN referred r ON r.candidate_id = ancestor AND referrer_id IS NOT NULL
)
SELECT candidate_id, hire_date, referrer_id, arg_max(ancestor, steps) AS root_id,
    max(steps) AS depth,
    (SELECT count(*) - 1 FROM paths below WHERE below.ancestor = r.candidate_id) AS descendants
FROM referred r JOIN paths USING (candidate_id)
GROUP BY r.candidate_id, hire_date, referrer_id
