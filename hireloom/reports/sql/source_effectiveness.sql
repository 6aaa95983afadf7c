-- Results per source, per category and overall.
SELECT CASE grouping(category, specific_source) WHEN 0 THEN 'source' WHEN 1 THEN 'category'
            ELSE 'total' END AS grain,
    category, specific_source, count(*) AS applications, count(date_hm_interview) AS interviewed,
    count(date_hire) AS hires, count(*) FILTER (is_application_withdrawn) AS withdrawn,
    hires / applications AS hire_rate
FROM (
    SELECT *, segmentation_application_source_category AS category,
        segmentation_application_source_specific_name AS specific_source
    FROM ${application_milestones} JOIN ${application_outcomes} USING (application_id)
)
GROUP BY ROLLUP (category, specific_source)
HAVING count(*) > 0
