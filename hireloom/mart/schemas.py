"""Schemas of the nine mart tables.

The tables are shared with tenants on other applicant tracking systems, so some columns have no
source in these extracts and are stored as null. Hashed keys are stored as 16 bytes.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hireloom.operators.conform import conform

# Maximum length of a mart string column, in code points.
MAX_TEXT_LENGTH = 250

DIMENSIONS = {
    "dim_applicant": """
        applicant_id string, applicant_key binary, crm_applicant_id string, customer_key binary,
        applicant_name string, applicant_email_address string, applicant_phone string,
        applicant_city string, applicant_state string, applicant_country string,
        applicant_ethnicity string, applicant_race string, applicant_gender string,
        applicant_veteran_status string, applicant_disability_status string
    """,
    "dim_application_status": """
        application_status_key binary, customer_key binary, application_step string,
        application_status string, application_status_group_name string,
        application_status_sort_order bigint
    """,
    "dim_job_event": """
        event_key binary, event_name string
    """,
    "dim_job_requisition": """
        job_req_key binary, job_req_id string, crm_job_req_id string, customer_key binary,
        job_req_status string, job_req_status_raw string, total_number_of_openings_requested bigint,
        total_number_of_openings_available bigint, job_profile_id string, job_profile_name string,
        job_posting_title string, job_city_name string, job_state_province_name string,
        job_country_name string, job_location_site_name string, job_position_type string,
        job_employment_type string, job_experience_level string, job_compensation_type string,
        job_overtime_compensation_type string, job_pay_grade_name string,
        finance_invoice_cancel_tier string, finance_invoice_forecast_hire_tier string,
        finance_invoice_forecast_open_tier string, finance_invoice_hire_tier string,
        finance_invoice_open_tier string, segmentation_job_category_major string,
        segmentation_job_category_minor string, segmentation_job_category_specific string,
        segmentation_job_level string, date_job_approved date, date_job_cancelled date,
        job_cancellation_reason string, date_job_closed date, date_job_created date,
        date_job_hold date, job_hold_reason string, date_job_opened date,
        date_job_posting_published date, date_job_posting_withdrawn date,
        date_job_removed_hold date, elapsed_days_job_in_hold_status bigint,
        elapsed_days_job_open bigint, elapsed_days_job_open_group string,
        elapsed_days_job_open_less_hold bigint, elapsed_days_job_open_less_hold_group string,
        business_unit_id string, business_unit_name string, cost_center_id string,
        cost_center_name string, department_id string, department_name string, function_id string,
        function_name string, industry_name string, hiring_manager_id string,
        hiring_manager_name string, hiring_manager_email string, job_family_id string,
        job_family_name string, job_family_group_name string, job_grade_name string,
        organizational_division_id string, organizational_division_name string, region_id string,
        region_name string, recruiters string, org_leadership_hierarchy_1_level_up string,
        org_leadership_hierarchy_2_levels_up string, org_leadership_hierarchy_3_levels_up string,
        org_leadership_hierarchy_4_levels_up string, org_leadership_hierarchy_5_levels_up string,
        org_leadership_hierarchy_6_levels_up string, org_leadership_hierarchy_7_levels_up string,
        org_leadership_hierarchy_8_levels_up string, org_leadership_hierarchy_9_levels_up string
    """,
    "dim_recruiter": """
        recruiter_key binary, recruiter_id string, customer_key binary, recruiter_name string,
        recruiter_email string, recruitment_team string
    """,
}

FACTS = {
    "fact_applications": """
        application_key binary, application_id string, crm_application_id string,
        customer_key binary, applicant_key binary, applicant_id string, job_req_key binary,
        job_req_id string, application_source_name string, application_source_type string,
        application_source_category string, application_source_referral_name string,
        application_source_referral_email string, application_current_step string,
        application_current_status string, application_disposition_reason string,
        is_application_dispositioned boolean, is_application_rejected boolean,
        is_application_rescinded boolean, is_application_withdrawn boolean,
        is_peak_application_reviewed boolean, peak_applications_pending_review_group string,
        segmentation_application_source_type string,
        segmentation_application_source_category string,
        segmentation_application_source_specific_name string,
        date_application_created timestamp_ntz, date_application_current_status timestamp_ntz,
        date_application_dispositioned timestamp_ntz, date_application_lead timestamp_ntz,
        date_application_new timestamp_ntz, date_application_rejected timestamp_ntz,
        date_application_review timestamp_ntz, date_application_screen timestamp_ntz,
        date_application_screen_pending timestamp_ntz,
        date_application_screen_successful timestamp_ntz, date_application_withdrawn timestamp_ntz,
        date_hire timestamp_ntz, date_hm_interview timestamp_ntz,
        date_hm_interview_pending timestamp_ntz, date_hm_interview_successful timestamp_ntz,
        date_pre_employment_complete timestamp_ntz, date_pre_employment_start timestamp_ntz,
        date_ready_for_start timestamp_ntz, date_start timestamp_ntz,
        date_submit_offer_request timestamp_ntz, date_submit_to_hm timestamp_ntz,
        date_verbal_offer_accept timestamp_ntz, date_verbal_offer_extend timestamp_ntz,
        date_written_offer_accept timestamp_ntz, date_written_offer_extend timestamp_ntz,
        elapsed_days_to_hire bigint, elapsed_days_to_hm_interview bigint,
        elapsed_days_to_offer_accept bigint, elapsed_days_to_start bigint
    """,
    "fact_job_requisition_transactions": """
        job_requisition_transaction_key binary, customer_key binary, job_req_key binary,
        job_req_id string, recruiter_key binary, recruiter_id string, date_key bigint,
        date_actual date, event_key binary, event_name string, event_datetime timestamp_ntz
    """,
    "fact_recruitment_transactions": """
        recruitment_transaction_key binary, customer_key binary, application_key binary,
        application_id string, applicant_key binary, applicant_id string, job_req_key binary,
        job_req_id string, recruiter_key binary, recruiter_id string, recruiter_name string,
        date_key bigint, date_actual date, application_status_key binary, application_step string,
        application_status string, date_application_status date, event_datetime timestamp_ntz
    """,
    "fact_job_opening": """
        job_inventory_key binary, customer_key binary, job_req_key binary, job_req_id string,
        job_id_opening_replaced string, job_opening_id string, job_position_id string,
        recruiter_key binary, recruiter_id string, recruiter_name string, application_key binary,
        application_id string, applicant_key binary, applicant_id string,
        is_job_opening_evergreen boolean, job_opening_justification string,
        job_opening_posting_type string, job_opening_replacement_for_employee_name string,
        job_opening_type string, job_opening_status string, snapshot date
    """,
}

MART_TABLES = {**DIMENSIONS, **FACTS}


def table_schema(name: str) -> StructType:
    """Return the declared schema of a dimension or fact table."""
    return StructType.fromDDL(MART_TABLES[name])


def conform_to_table_schema(df: DataFrame, name: str) -> DataFrame:
    """Conform `df` to the declared schema of a dimension or fact table."""
    return conform(df, table_schema(name), name, MAX_TEXT_LENGTH)
