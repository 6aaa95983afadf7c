"""Build the four fact tables. Builders return the source-mapped columns, with hex keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, least, lit

from hireloom.functions.aggregates import max_per_column
from hireloom.functions.columns import alias_columns, all_not_null
from hireloom.functions.dates import date_key
from hireloom.functions.keys import hashed_id, seat_label, surrogate_key, tenant_key
from hireloom.mart.histories import aggregate_history, filter_to_deduped_applications
from hireloom.mart.jobs import with_capped_seats
from hireloom.mart.tenants import with_customer_key, customer_key
from hireloom.mart.vocabulary import JOB_EVENTS, OFFER_STATUSES
from hireloom.operators.joins import lookup_join
from hireloom.operators.reshape import repeat_rows, unpivot_events
from hireloom.operators.seats import SEAT_NUMBER, allocate_seats, expand_seats
from hireloom.settings import MartRules, Settings

# Seats are allocated to the most recent applications first.
SEAT_ALLOCATION_ORDER = ("application_date", "application_id", "candidate_id")

# Columns that the fact tables require from the deduplicated jobs.
EVENT_JOB_COLUMNS = ("recruiter_name", *filter(None, JOB_EVENTS.values()))
SEAT_JOB_COLUMNS = (
    "seats",
    "recruiter_name",
    "is_job_opening_evergreen",
    "job_opening_justification",
    "job_opening_type",
    "replacement_or_redeployment_for_please_add_employee_name",
)


def fact_applications(
    applications: DataFrame, customers: DataFrame, tenant: str
) -> DataFrame:
    """Build the accumulating snapshot: keys, milestones and outcome per surviving application."""
    return applications.withColumns(
        {
            "application_key": tenant_key("application_id", tenant),
            "customer_key": customer_key(customers, tenant),
            "applicant_key": tenant_key("candidate_id", tenant),
            "applicant_id": col("candidate_id"),
            "job_req_key": tenant_key("job_req_id", tenant),
        }
    )


def unpivot_job_events(jobs: DataFrame) -> DataFrame:
    """Unpivot deduplicated jobs to one row per job and lifecycle event with a non-null date."""
    date_columns = {event: column for event, column in JOB_EVENTS.items() if column}
    id_columns = ["job_req_id", "recruiter_name"]
    return unpivot_events(jobs, id_columns, date_columns, "event_name", "date_actual")


def fact_job_requisition_transactions(
    jobs: DataFrame, customers: DataFrame, tenant: str
) -> DataFrame:
    """Return one row per job and lifecycle event with a non-null date."""
    event_key = tenant_key("event_name", tenant)
    events = unpivot_job_events(jobs).withColumns(
        {
            "job_requisition_transaction_key": surrogate_key("job_req_id", event_key),
            "job_req_key": tenant_key("job_req_id", tenant),
            "recruiter_key": tenant_key("recruiter_name", tenant),
            "recruiter_id": hashed_id("recruiter_name"),
            "date_key": date_key("date_actual"),
            "event_key": event_key,
            "event_datetime": col("date_actual"),
        }
    )
    return with_customer_key(events, customers, tenant)


def fact_recruitment_transactions(
    summaries: DataFrame,
    applications: DataFrame,
    jobs: DataFrame,
    customers: DataFrame,
    tenant: str,
) -> DataFrame:
    """Return one row per deduplicated application at its current status, dated by application date.

    If a history has several candidates, jobs or recruiters, the maximum of each id and of its
    hashed key are taken independently, so the two may refer to different entities.
    """
    recruiters = jobs.select("job_req_id", "recruiter_name")
    recruiters = recruiters.withColumn("recruiter_id", hashed_id("recruiter_name"))
    with_recruiters = lookup_join(summaries, recruiters, "job_req_id")
    max_columns = {
        "applicant_key": tenant_key("candidate_id", tenant),
        "applicant_id": "candidate_id",
        "job_req_key": tenant_key("job_req_id", tenant),
        "job_req_id": "job_req_id",
        "recruiter_id": "recruiter_id",
        "recruiter_name": "recruiter_name",
    }
    step = "survivor_application_step_name"
    status = "survivor_ats_application_status"
    columns = {
        "recruitment_transaction_key": surrogate_key(
            "application_id", lit(tenant), step, status, "application_date"
        ),
        "customer_key": customer_key(customers, tenant),
        "application_key": tenant_key("application_id", tenant),
        "recruiter_key": tenant_key("recruiter_name", tenant),
        "date_key": date_key("application_date"),
        "date_actual": "application_date",
        "application_status_key": surrogate_key(step, status, lit(tenant)),
        "application_step": step,
        "application_status": status,
        "date_application_status": "application_date",
        "event_datetime": "application_date",
    }
    aggregated = aggregate_history(
        with_recruiters, applications, max_per_column(max_columns)
    )
    return aggregated.select("application_id", *max_columns, *alias_columns(columns))


def filter_applications_with_offers(applications: DataFrame) -> DataFrame:
    """Filter deduplicated applications to those with an extended or accepted offer."""
    has_offer = col("application_status_name").isin(*OFFER_STATUSES)
    return applications.filter(has_offer & col("application_id").isNotNull())


def with_offer_counts(jobs: DataFrame, applications: DataFrame) -> DataFrame:
    """Add an `offers` count to each deduplicated job, dropping jobs with a null id."""
    counts = (
        filter_applications_with_offers(applications)
        .groupBy("job_req_id")
        .agg(count("*").alias("offers"))
    )
    joined = jobs.filter(all_not_null("job_req_id")).join(counts, "job_req_id", "left")
    return joined.fillna(0, ["offers"])


def assign_offers_to_seats(
    summaries: DataFrame, applications: DataFrame, jobs: DataFrame, rules: MartRules
) -> DataFrame:
    """Return one row per listed seat of each deduplicated job, with its assigned offer, if any."""
    offers = filter_applications_with_offers(applications)
    if not rules.one_seat_per_application:
        n_repeats = least("events", lit(rules.max_seats))
        offers = repeat_rows(
            filter_to_deduped_applications(summaries, offers), n_repeats, "event_number"
        )
    return allocate_seats(
        expand_seats(with_capped_seats(jobs, rules), "seats"),
        offers.select("job_req_id", *SEAT_ALLOCATION_ORDER),
        key="job_req_id",
        order=[desc(name) for name in SEAT_ALLOCATION_ORDER],
        most=rules.max_seats,
    )


def fact_job_opening(
    seats: DataFrame, customers: DataFrame, settings: Settings
) -> DataFrame:
    """Build a snapshot of the seat inventory as of the reporting date.

    Unlike in the other fact tables, application and applicant ids are hashed here, so join on the
    surrogate keys instead.
    """
    tenant = settings.tenant
    opening_id = seat_label("job_req_id", SEAT_NUMBER)
    columns = {
        "job_inventory_key": tenant_key(opening_id, tenant),
        "job_req_key": tenant_key("job_req_id", tenant),
        "job_opening_id": opening_id,
        "recruiter_key": tenant_key("recruiter_name", tenant),
        "recruiter_id": hashed_id("recruiter_name"),
        "application_key": tenant_key("application_id", tenant),
        "application_id": hashed_id("application_id"),
        "applicant_key": tenant_key("candidate_id", tenant),
        "applicant_id": hashed_id("candidate_id"),
        "job_opening_replacement_for_employee_name": col(
            "replacement_or_redeployment_for_please_add_employee_name"
        ),
        "job_opening_status": col("job_req_status"),
        "snapshot": lit(settings.as_of),
    }
    return with_customer_key(seats.withColumns(columns), customers, tenant)
