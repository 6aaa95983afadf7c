-- The milestones of every application.
WITH events AS (FROM applicants_typed) SELECT * FROM ${milestone_dates}
