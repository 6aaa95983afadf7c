"""Deduplicate applications to one surviving record per candidate and job."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col

from hireloom.functions.columns import all_not_null
from hireloom.functions.labels import mask_when
from hireloom.operators.joins import flag_matching, lookup_join
from hireloom.operators.ranking import dedupe_by_key
from hireloom.settings import CURRENT_RULES, MartRules

RANKER = "application_status_ranker"
CURRENT_STATUS = "application_current_status"
CANDIDATE_JOB_KEY = ["candidate_id", "job_req_id"]

EVENT_COLUMNS = [
    "application_id",
    "candidate_id",
    "job_req_id",
    "application_date",
    "created_date",
    "application_status",
    CURRENT_STATUS,
]
ALIGNMENT_COLUMNS = [
    "application_status_name",
    "application_step_name",
    "ats_application_status",
    "application_disposition_type",
    RANKER,
]


def get_status_rankings(alignment: DataFrame) -> DataFrame:
    """Return the highest-ranked alignment row for each current status.

    Terminal statuses get a null rank, so any active application outranks them. Deduplicating here
    prevents a status that is mapped twice from fanning out the join with the history.
    """
    is_terminal = col("application_disposition_type").isNotNull()
    ranked = alignment.withColumn(
        RANKER, mask_when("application_status_rank", is_terminal)
    ).select(col("ats_application_status").alias(CURRENT_STATUS), *ALIGNMENT_COLUMNS)
    return dedupe_by_key(ranked, [CURRENT_STATUS], [RANKER])


def get_valid_applications(
    summaries: DataFrame,
    jobs: DataFrame,
    alignment: DataFrame,
    rules: MartRules = CURRENT_RULES,
) -> DataFrame:
    """Return the top-ranked event of each application that has a date and a known job.

    Anonymized applications are excluded if `rules.drop_anonymized` is set.
    """
    status_ranks = get_status_rankings(alignment).select(CURRENT_STATUS, RANKER)
    flagged = flag_matching(summaries, jobs, "job_req_id", "known")
    ranked = lookup_join(flagged, status_ranks, CURRENT_STATUS)
    is_valid = (col("known") & all_not_null("application_date")).alias("usable")
    events = ranked.select("*", "last_event.*").select(
        *EVENT_COLUMNS, RANKER, is_valid, "anonymized"
    )
    # Rank invalid rows last instead of filtering them out, as they may carry the anonymized flag.
    order_by = [
        "usable",
        RANKER,
        "application_date",
        "created_date",
        "application_status",
    ]
    is_anonymized = (bool_or("anonymized") & all_not_null("application_id")).alias(
        "erased"
    )
    deduped = dedupe_by_key(
        events, ["application_id"], order_by, [is_anonymized]
    ).filter("usable")
    valid = deduped.filter(~col("erased")) if rules.drop_anonymized else deduped
    return valid.select(*EVENT_COLUMNS, RANKER)


def select_surviving_applications(valid: DataFrame, alignment: DataFrame) -> DataFrame:
    """Keep one valid application per candidate and job: highest status rank, then latest date."""
    deduped = dedupe_by_key(
        valid, CANDIDATE_JOB_KEY, [RANKER, "application_date", "application_id"]
    )
    enriched = lookup_join(
        deduped, get_status_rankings(alignment).drop(RANKER), CURRENT_STATUS
    )
    return enriched.select(*EVENT_COLUMNS, *ALIGNMENT_COLUMNS)


def dedupe_applications(
    summaries: DataFrame,
    jobs: DataFrame,
    alignment: DataFrame,
    rules: MartRules = CURRENT_RULES,
) -> DataFrame:
    """Return one application per candidate and job, with its standardized status and step."""
    return select_surviving_applications(
        get_valid_applications(summaries, jobs, alignment, rules), alignment
    )
