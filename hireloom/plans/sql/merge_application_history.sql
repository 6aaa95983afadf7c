-- The stored events of applications that were not resent, and all incoming ones.
WITH incoming AS ${stage_applicants}
SELECT * FROM applicants_typed ANTI JOIN incoming USING (application_id)
UNION
SELECT * FROM incoming
