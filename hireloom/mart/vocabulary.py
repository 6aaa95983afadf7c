"""Status values used by the applicant tracking system and their reporting labels in the mart."""

# Marker written into each personal column by a data erasure request.
ANONYMIZED = "Anonymized"
PERSONAL_COLUMNS = ("first_name", "last_name", "mobile_phone", "email_address")

VERBAL_OFFER = "Verbal Offer Extended"
OFFER_ACCEPTED = "Offer Accepted"
HIRED = "Hired"

# Milestone date columns in hiring order, mapped to the application status that sets each date.
MILESTONES = {
    "date_application_review": "Under Recruiter Review",
    "date_application_screen_pending": "Recruiter Phone Screen Scheduled",
    "date_application_screen": "Recruiter Phone Screen Completed",
    "date_submit_to_hm": "Under HM Review",
    "date_hm_interview_pending": "Interview Scheduled",
    "date_hm_interview": "Interview Completed",
    "date_submit_offer_request": "Offer Approved",
    "date_verbal_offer_extend": VERBAL_OFFER,
    "date_verbal_offer_accept": OFFER_ACCEPTED,
    "date_written_offer_extend": "Written Offer Extended",
    "date_written_offer_accept": "Written Offer Accepted",
    "date_pre_employment_start": "Post-Offer Contingencies Initiated",
    "date_pre_employment_complete": "Post-Offer Contingencies Completed",
    "date_ready_for_start": "Move to Onboarding",
}

# Standardized statuses in which an application occupies a job opening.
OFFER_STATUSES = (
    VERBAL_OFFER,
    OFFER_ACCEPTED,
    "Written Offer Extended",
    "Written Offer Accepted",
)

# Steps that end an application without a hire.
REJECTED, WITHDRAWN, RESCINDED = DISPOSITION_STEPS = (
    "Rejected",
    "Withdrawn",
    "Rescinded",
)

# Labels for a candidate's Yes/No answers.
SOURCE_TYPES = {"Yes": "Internal", "No": "External"}
DISABILITY_STATUSES = {"Yes": "Disabled", "No": "Not Disabled"}

# Manually maintained statuses of active jobs, mapped to their reporting labels.
OPEN = "Open"
CLOSED = "Closed"
LIVE_JOB_STATUSES = {
    "Pending Approval": "Pending",
    "Approved": OPEN,
    "Open": OPEN,
    "On Hold": "Hold",
}

# Requisition types that never close, and labels for other job attributes.
EVERGREEN_TYPES = ("Evergreen", "Child of Evergreen")
POSITION_TYPES = dict.fromkeys(EVERGREEN_TYPES, "Sourcing/Pipeline")
OVERTIME_TYPES = {"No FLSA Required": "Non-Exempt"}
JUSTIFICATION_PATTERNS = {
    "%Addition%": "Addition to Headcount",
    "%Replacement%": "Replacement",
}
REDEPLOYMENT_PATTERNS = {"%Redeployment%": "Replacement"}

# Country prefixes of the state codes for which the state is reported.
STATE_COUNTRIES = ("US", "CA")

# Inclusive upper bound of each age band, in days. The final band is open-ended.
AGE_BAND_BOUNDS = (30, 60, 90, 120)

# Job lifecycle events mapped to their date columns. No extract provides a cancellation date.
JOB_EVENTS = {
    "Job Created": "date_job_created",
    "Job Opened": "date_job_opened",
    "Job Closed": "date_job_closed",
    "Job Cancelled": None,
    "Job On Hold": "date_job_hold",
}
