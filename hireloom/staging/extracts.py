"""Declared extract schemas: the source header, staged name and type of each column."""

from typing import NamedTuple

from hireloom.staging.types import ColumnType


class ColumnSpec(NamedTuple):
    """A column definition in an extract schema."""

    header: str
    name: str
    type: ColumnType = ColumnType.VARCHAR


ExtractSchema = tuple[ColumnSpec, ...]

APPLICANTS: ExtractSchema = (
    ColumnSpec("Gender:", "gender"),
    ColumnSpec(
        "Are you liable for full-time or part-time National Service",
        "are_you_liable_for_full_time_or_part_time_national_service",
    ),
    ColumnSpec("Mobile Phone", "mobile_phone"),
    ColumnSpec("Disability Status", "disability_status"),
    ColumnSpec("Created Date", "created_date", ColumnType.DATE),
    ColumnSpec("Salutation:", "salutation"),
    ColumnSpec("Candidate Country/Region", "candidate_country_region"),
    ColumnSpec("Application Status", "application_status"),
    ColumnSpec("Application Status Category", "application_status_category"),
    ColumnSpec("Is Current Status", "is_current_status"),
    ColumnSpec("Ethnicity", "ethnicity"),
    ColumnSpec("Is Internal", "is_internal"),
    ColumnSpec("Candidate ID", "candidate_id", ColumnType.NUMBER),
    ColumnSpec("App_Job Start Date", "app_job_start_date", ColumnType.DATE),
    ColumnSpec("First Name", "first_name"),
    ColumnSpec("Are you a Veteran", "are_you_a_veteran"),
    ColumnSpec(
        "How did you hear about this position", "how_did_you_hear_about_this_position"
    ),
    ColumnSpec("Application Date", "application_date", ColumnType.DATE),
    ColumnSpec("Last Name", "last_name"),
    ColumnSpec("Application ID", "application_id", ColumnType.NUMBER),
    ColumnSpec(
        "If Employee Referral Provide Name:", "if_employee_referral_provide_name"
    ),
    ColumnSpec("Application Current Status", "application_current_status"),
    ColumnSpec("Job Req ID", "job_req_id", ColumnType.NUMBER),
    ColumnSpec("Email Address", "email_address"),
    ColumnSpec("State", "state"),
    ColumnSpec("Source Details", "source_details"),
    ColumnSpec("Race", "race"),
    ColumnSpec("Hired On", "hired_on", ColumnType.DATE),
    ColumnSpec("City", "city"),
    ColumnSpec("Highest Degree Completed:", "highest_degree_completed"),
    ColumnSpec("Source", "source"),
)

STATUS_ALIGNMENT: ExtractSchema = (
    ColumnSpec(
        "INCLUDE_FOR_SUBMIT_TO_HM_TO_INCLUDE_FOR_HM_INTERVIEW",
        "include_for_submit_to_hm_to_include_for_hm_interview",
    ),
    ColumnSpec(
        "INCLUDE_FOR_APPLICATION_COMPLETE_TO_APPLICATION_REVIEW",
        "include_for_application_complete_to_application_review",
    ),
    ColumnSpec("Application Step Name", "application_step_name"),
    ColumnSpec(
        "INCLUDE_FOR_APPLICATION_REVIEW_TO_APPLICATION_SCREEN",
        "include_for_application_review_to_application_screen",
    ),
    ColumnSpec("Display Order", "display_order", ColumnType.NUMBER),
    ColumnSpec("Application Status Name", "application_status_name"),
    ColumnSpec("Application Status Rank", "application_status_rank", ColumnType.NUMBER),
    ColumnSpec(
        "INCLUDE_FOR_HM_INTERVIEW_TO_APPLICATION_VERBAL_OFFER_ACCEPT",
        "include_for_hm_interview_to_application_verbal_offer_accept",
    ),
    ColumnSpec(
        "INCLUDE_FOR_APPLICATION_SCREEN_TO_APPLICATION_SUBMIT_TO_HM",
        "include_for_application_screen_to_application_submit_to_hm",
    ),
    ColumnSpec(
        "INCLUDE_FOR_VERBAL_OFFER_ACCEPT_TO_APPLICATION_HIRE",
        "include_for_verbal_offer_accept_to_application_hire",
    ),
    ColumnSpec("ATS Application Status", "ats_application_status"),
    ColumnSpec("Application Disposition Type", "application_disposition_type"),
)

COUNTRIES: ExtractSchema = (
    ColumnSpec("Job Location Country", "job_location_country"),
    ColumnSpec("Job Country", "job_country"),
)

JOBS: ExtractSchema = (
    ColumnSpec("Job Shift", "job_shift"),
    ColumnSpec("Job Posting Type ", "job_posting_type"),
    ColumnSpec("Employee Class", "employee_class"),
    ColumnSpec("Owner", "owner"),
    ColumnSpec("EEO Category", "eeo_category"),
    ColumnSpec("Job Posting Function ", "job_posting_function"),
    ColumnSpec(
        "ELT Member (Professional Role) / VP -Operations (Production Role) First name",
        "elt_member_first_name",
    ),
    ColumnSpec("Job Req ID", "job_req_id", ColumnType.NUMBER),
    ColumnSpec(
        "L-3 Manager (Professional Role) / Director Operations (Production Role) Last Name",
        "l_3_manager_last_name",
    ),
    ColumnSpec("Target Start Date", "target_start_date", ColumnType.DATE),
    ColumnSpec("Recruiter Last Name", "recruiter_last_name"),
    ColumnSpec(
        "Currently With Approver First Name", "currently_with_approver_first_name"
    ),
    ColumnSpec("FLSA Status - US Only", "flsa_status_us_only"),
    ColumnSpec("Closed Date", "closed_date", ColumnType.DATE),
    ColumnSpec("HR Business Partner Last Name", "hr_business_partner_last_name"),
    ColumnSpec(
        "Requisition Taken off Hold Date",
        "requisition_taken_off_hold_date",
        ColumnType.DATE,
    ),
    ColumnSpec("Job Posting City", "job_posting_city"),
    ColumnSpec("Job Req Status- Manual Update!", "job_req_status_manual_update"),
    ColumnSpec("State/Province/Other", "state_province_other"),
    ColumnSpec(
        "Hiring Manager User Sys ID", "hiring_manager_user_sys_id", ColumnType.NUMBER
    ),
    ColumnSpec("Headcount Type", "headcount_type"),
    ColumnSpec(
        "HR Business Partner User Sys ID",
        "hr_business_partner_user_sys_id",
        ColumnType.NUMBER,
    ),
    ColumnSpec("Job Title", "job_title"),
    ColumnSpec("City", "city"),
    ColumnSpec(
        "ELT Member (Professional Role) / VP -Operations (Production Role) Last Name",
        "elt_member_last_name",
    ),
    ColumnSpec("Tier", "tier"),
    ColumnSpec("Intake Completed Date", "intake_completed_date", ColumnType.DATE),
    ColumnSpec("Company", "company"),
    ColumnSpec("Requisition Status", "requisition_status"),
    ColumnSpec("Date Created", "date_created", ColumnType.DATE),
    ColumnSpec("Requisition Type", "requisition_type"),
    ColumnSpec("Recruiting Team Comments", "recruiting_team_comments"),
    ColumnSpec("Business Unit", "business_unit"),
    ColumnSpec("Job Function Type_1", "job_function_type_1"),
    ColumnSpec("Job Function Type", "job_function_type"),
    ColumnSpec(
        "Currently With Approver Last Name", "currently_with_approver_last_name"
    ),
    ColumnSpec("Job Location Country", "job_location_country"),
    ColumnSpec("Department", "department"),
    ColumnSpec("Location", "location"),
    ColumnSpec("Cost Center", "cost_center"),
    ColumnSpec("Employee Type", "employee_type"),
    ColumnSpec("Pay Grade", "pay_grade"),
    ColumnSpec("Hiring Manager Last Name", "hiring_manager_last_name"),
    ColumnSpec("Region", "region"),
    ColumnSpec("Regular/Temporary", "regular_temporary"),
    ColumnSpec("Job Posting State/Province/Other", "job_posting_state_province_other"),
    ColumnSpec(
        "L-3 Manager (Professional Role) / Director Operations (Production Role) First name",
        "l_3_manager_first_name",
    ),
    ColumnSpec("Recruiter First Name", "recruiter_first_name"),
    ColumnSpec("Job Posting Country", "job_posting_country"),
    ColumnSpec(
        "Replacement or Redeployment for (Please add employee name)",
        "replacement_or_redeployment_for_please_add_employee_name",
    ),
    ColumnSpec("Division", "division"),
    ColumnSpec("Approved Date", "approved_date", ColumnType.TIMESTAMP_TYPE2),
    ColumnSpec(
        "Requisition Put on Hold Date", "requisition_put_on_hold_date", ColumnType.DATE
    ),
    ColumnSpec("HR Business Partner First name", "hr_business_partner_first_name"),
    ColumnSpec("Confidential", "confidential"),
    ColumnSpec("Number of Openings", "number_of_openings", ColumnType.NUMBER),
    ColumnSpec("Hiring Manager First Name", "hiring_manager_first_name"),
)

RECRUITERS: ExtractSchema = (
    ColumnSpec("Recruitment Team", "recruitment_team"),
    ColumnSpec("Recruiter Name", "recruiter_name"),
)

SOURCE_SEGMENTATION: ExtractSchema = (
    ColumnSpec("StdMap Specific Source", "std_map_specific_source"),
    ColumnSpec("StdMap Broad Source Category", "std_map_broad_source_category"),
    ColumnSpec("ATS Source Details", "ats_source_details"),
    ColumnSpec("StdMap Internal/External", "std_map_internal_external"),
)

STATES: ExtractSchema = (
    ColumnSpec("State/Province/Other", "state_province_other"),
    ColumnSpec("Job State Name", "job_state_name"),
)

JOB_SEGMENTATION: ExtractSchema = (
    ColumnSpec("StdMap Job Category Minor", "std_map_job_category_minor"),
    ColumnSpec("StdMap Job Level", "std_map_job_level"),
    ColumnSpec("StdMap Job Category Major", "std_map_job_category_major"),
    ColumnSpec("StdMap Job Category Specific", "std_map_job_category_specific"),
    ColumnSpec("Job Title", "job_title"),
)

OFFERS: ExtractSchema = (
    ColumnSpec("Offer ID", "offer_id", ColumnType.NUMBER),
    ColumnSpec("Application ID", "application_id", ColumnType.NUMBER),
    ColumnSpec("Req #", "req_number", ColumnType.NUMBER),
    ColumnSpec("Base Salary (Annual)", "base_salary_annual", ColumnType.FLOAT),
    ColumnSpec("Bonus %", "bonus_pc", ColumnType.FLOAT),
    ColumnSpec("Relocation & Visa", "relocation_and_visa", ColumnType.BOOLEAN),
    ColumnSpec("Is Counter-Offer?", "is_counter_offer", ColumnType.BOOLEAN),
    ColumnSpec("remoteFlag", "remote_flag", ColumnType.BOOLEAN),
    ColumnSpec("Total # of Revisions", "total_number_of_revisions", ColumnType.NUMBER),
    ColumnSpec("Sent @ [Local]", "sent_at_local", ColumnType.TIMESTAMP_ANY),
    ColumnSpec("HR Approved On", "hr_approved_on", ColumnType.TIMESTAMP_ANY),
    ColumnSpec(
        "Candidate's Reply Time", "candidates_reply_time", ColumnType.TIMESTAMP_ANY
    ),
    ColumnSpec("Proposed Start Date", "proposed_start_date", ColumnType.DATE),
    ColumnSpec("Sign-On Amount*", "sign_on_amount", ColumnType.FLOAT),
    ColumnSpec("EXPIRY_DATE", "expiry_date", ColumnType.DATE),
    ColumnSpec("2nd Approver", "nd_approver"),
    ColumnSpec("Notes", "notes"),
    ColumnSpec("Notes:", "notes_2"),
    ColumnSpec("2025", "col_19"),
)

# Extracts that feed the mart, keyed by raw table name. Offers are staged separately.
MART_EXTRACTS = {
    "applicants_untyped": APPLICANTS,
    "application_status_alignment_untyped": STATUS_ALIGNMENT,
    "country_untyped": COUNTRIES,
    "jobs_untyped": JOBS,
    "recruiters_untyped": RECRUITERS,
    "source_segmentation_untyped": SOURCE_SEGMENTATION,
    "state_untyped": STATES,
    "job_segmentation_untyped": JOB_SEGMENTATION,
}
ALL_EXTRACTS = {**MART_EXTRACTS, "offers_untyped": OFFERS}
