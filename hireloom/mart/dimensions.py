"""Build the five dimension tables. Builders return the source-mapped columns, with hex keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hireloom.functions.aggregates import max_per_column
from hireloom.functions.columns import as_column, alias_columns
from hireloom.functions.keys import hashed_id, surrogate_key, tenant_key
from hireloom.functions.labels import recode
from hireloom.functions.text import full_name
from hireloom.mart.tenants import with_customer_key, customer_key
from hireloom.mart.vocabulary import DISABILITY_STATUSES, JOB_EVENTS
from hireloom.operators.joins import lookup_join
from hireloom.sources.literals import create_inline_table

# Maps requisition dimension columns to the staging columns they are copied from.
REQUISITION_SOURCES = {
    "job_req_status_raw": "job_req_status_manual_update",
    "total_number_of_openings_requested": "number_of_openings",
    "job_profile_name": "eeo_category",
    "job_city_name": "city",
    "job_location_site_name": "location",
    "job_employment_type": "job_posting_type",
    "job_experience_level": "job_shift",
    "job_pay_grade_name": "pay_grade",
    "finance_invoice_open_tier": "tier",
    "date_job_approved": "intake_completed_date",
    "business_unit_name": "business_unit",
    "cost_center_name": "cost_center",
    "department_name": "department",
    "function_name": "job_posting_function",
    "industry_name": "company",
    "hiring_manager_id": "hiring_manager_user_sys_id",
    "job_family_name": "owner",
    "job_grade_name": "confidential",
    "organizational_division_name": "division",
    "region_name": "region",
}

# Maps each full-name column to the role prefix of its first and last name source columns.
REQUISITION_PEOPLE = {
    "hiring_manager_name": "hiring_manager",
    "org_leadership_hierarchy_2_levels_up": "elt_member",
    "org_leadership_hierarchy_3_levels_up": "l_3_manager",
    "org_leadership_hierarchy_5_levels_up": "hr_business_partner",
}


def dim_applicant(
    applicants: DataFrame, customers: DataFrame, tenant: str
) -> DataFrame:
    """Return one row per candidate in the full history, taking the maximum of each attribute."""
    attributes = {
        "applicant_name": full_name("first_name", "last_name"),
        "applicant_email_address": "email_address",
        "applicant_phone": "mobile_phone",
        "applicant_city": "city",
        "applicant_state": "state",
        "applicant_country": "candidate_country_region",
        "applicant_ethnicity": "ethnicity",
        "applicant_race": "race",
        "applicant_gender": "gender",
        "applicant_veteran_status": "are_you_a_veteran",
        "applicant_disability_status": recode("disability_status", DISABILITY_STATUSES),
    }
    candidates = applicants.groupBy(col("candidate_id").alias("applicant_id"))
    return candidates.agg(*max_per_column(attributes)).withColumns(
        {
            "applicant_key": tenant_key("applicant_id", tenant),
            "customer_key": customer_key(customers, tenant),
        }
    )


def dim_application_status(
    alignment: DataFrame, customers: DataFrame, tenant: str
) -> DataFrame:
    """Return one application status row for each row of the alignment sheet."""
    step = "application_step_name"
    status = "ats_application_status"
    columns = {
        "application_status_key": surrogate_key(step, status, lit(tenant)),
        "application_step": step,
        "application_status": status,
        "application_status_sort_order": "application_status_rank",
    }
    return with_customer_key(
        alignment.select(alias_columns(columns)), customers, tenant
    )


def dim_job_event(spark: SparkSession, tenant: str) -> DataFrame:
    """Return one row per job lifecycle event type."""
    events = create_inline_table(
        spark, [[name] for name in JOB_EVENTS], "event_name string"
    )
    return events.withColumn("event_key", tenant_key("event_name", tenant))


def dim_job_requisition(
    jobs: DataFrame, customers: DataFrame, tenant: str
) -> DataFrame:
    """Return one row per job. Expects deduplicated jobs with status, age and classification."""
    columns = {
        "job_req_key": tenant_key("job_req_id", tenant),
        **{name: as_column(source) for name, source in REQUISITION_SOURCES.items()},
        **{
            name: full_name(f"{role}_first_name", f"{role}_last_name")
            for name, role in REQUISITION_PEOPLE.items()
        },
    }
    return with_customer_key(jobs.withColumns(columns), customers, tenant)


def with_recruitment_team(df: DataFrame, recruiters: DataFrame) -> DataFrame:
    """Add the team for each `recruiter_name`, taking the maximum if the sheet lists several."""
    teams = recruiters.groupBy("recruiter_name").agg(
        F.max("recruitment_team").alias("recruitment_team")
    )
    return lookup_join(df, teams, "recruiter_name")


def dim_recruiter(
    jobs: DataFrame, recruiters: DataFrame, customers: DataFrame, tenant: str
) -> DataFrame:
    """Return one row per recruiter named on the latest version of a job."""
    names = jobs.select("recruiter_name").dropna().distinct()
    return with_recruitment_team(names, recruiters).withColumns(
        {
            "recruiter_key": tenant_key("recruiter_name", tenant),
            "recruiter_id": hashed_id("recruiter_name"),
            "customer_key": customer_key(customers, tenant),
        }
    )
