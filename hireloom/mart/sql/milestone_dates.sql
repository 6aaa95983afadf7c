-- Per application in `events`, which the enclosing statement defines, its last day at each status.
PIVOT (SELECT application_id, application_status, created_date FROM events)
ON application_status IN (
    'Under Recruiter Review' AS date_application_review,
    'Recruiter Phone Screen Scheduled' AS date_application_screen_pending,
    'Recruiter Phone Screen Completed' AS date_application_screen,
    'Under HM Review' AS date_submit_to_hm,
    'Interview Scheduled' AS date_hm_interview_pending,
    'Interview Completed' AS date_hm_interview,
    'Offer Approved' AS date_submit_offer_request,
    'Verbal Offer Extended' AS date_verbal_offer_extend,
    'Offer Accepted' AS date_verbal_offer_accept,
    'Written Offer Extended' AS date_written_offer_extend,
    'Written Offer Accepted' AS date_written_offer_accept,
    'Post-Offer Contingencies Initiated' AS date_pre_employment_start,
    'Post-Offer Contingencies Completed' AS date_pre_employment_complete,
    'Move to Onboarding' AS date_ready_for_start
)
USING max(created_date)
