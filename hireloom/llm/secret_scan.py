"""Detect and redact credentials using known patterns and a randomness model."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    get,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from hireloom.llm.randomness import (
    RandomnessModel,
    fit_randomness_model,
    generate_labelled_samples,
    encode_transitions,
)
from hireloom.llm.spans import find_matches, let, replace_spans


class SecretPattern(NamedTuple):
    """A regex whose capture `group` is a secret if it has at least `min_length` characters."""

    pattern: str
    group: int = 0
    min_length: int = 1


# Values assigned to sensitive key names, AWS access key ids, and long hexadecimal strings.
KNOWN_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    "access": SecretPattern(r"AKIA[A-Z0-9]{16,}"),
    "hex": SecretPattern(r"[0-9a-f]{24,}"),
}
RANDOM_KIND = "random"
SECRET_KINDS = (*KNOWN_PATTERNS, RANDOM_KIND)

CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{16,}={0,2}"
# A candidate is classified as random if its log-likelihood ratio meets both thresholds.
MIN_LOG_RATIO = 6.0
MIN_LOG_RATIO_PER_TRANSITION = 0.25
PLACEHOLDER = "[SECRET]"


def find_secret_spans(
    text: Column, model: RandomnessModel, whole_matches: bool = False
) -> Column:
    """Return each secret's `kind`, `start` and `end`, sorted by start, then `SECRET_KINDS` order.

    Spans of different kinds may overlap, but a random span contained in the previous span is
    dropped. Plain numbers are never classified as random. An assignment's span covers only its
    value or, with `whole_matches`, runs from the key name to the end of the value.
    """
    start_field = "match_start" if whole_matches else "start"

    def to_spans(kind: str, matches: Column) -> Column:
        rank = lit(SECRET_KINDS.index(kind)).alias("rank")
        kind_col = lit(kind).alias("kind")
        return transform(
            matches,
            lambda m: struct(
                m[start_field].alias("start"), rank, m.end.alias("end"), kind_col
            ),
        )

    def match_pattern(kind: str, spec: SecretPattern) -> Column:
        matches = find_matches(text, spec.pattern, spec.group)
        return to_spans(
            kind, F.filter(matches, lambda m: length(m["value"]) >= spec.min_length)
        )

    def meets_threshold(pairs: Column) -> Column:
        threshold = greatest(
            lit(MIN_LOG_RATIO), MIN_LOG_RATIO_PER_TRANSITION * size(pairs)
        )
        return model.log_ratio(pairs) >= threshold

    def is_random(match: Column) -> Column:
        # Deduplicate transitions, since repeating one adds no evidence of randomness.
        pairs = array_distinct(encode_transitions(match["value"]))
        return match["value"].rlike("[A-Za-z]") & let(pairs, meets_threshold)

    def drop_redundant_spans(spans: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(spans, i - 1)["end"], lit(0))
            return (span["kind"] != RANDOM_KIND) | (span["end"] > prev_end)

        return transform(
            F.filter(spans, should_keep),
            lambda span: struct(
                *(span[name].alias(name) for name in ("kind", "start", "end"))
            ),
        )

    random_spans = to_spans(
        RANDOM_KIND, F.filter(find_matches(text, CANDIDATE_PATTERN), is_random)
    )
    all_spans = concat(
        *(match_pattern(kind, spec) for kind, spec in KNOWN_PATTERNS.items()),
        random_spans
    )
    return let(sort_array(all_spans), drop_redundant_spans)


def scan_secrets(
    docs: DataFrame, model: RandomnessModel | None = None, whole_matches: bool = False
) -> DataFrame:
    """Return each row's `doc_id` and the `secrets` that `find_secret_spans` finds in its `text`.

    If `model` is omitted, one is trained on `generate_labelled_samples(docs)`.

    Null or empty text has no secrets. Every row is scanned in full, including those with null or
    duplicate ids. Other columns are ignored, and empty input returns no rows.
    """
    model = model or fit_randomness_model(generate_labelled_samples(docs))
    return docs.select(
        "doc_id", find_secret_spans(col("text"), model, whole_matches).alias("secrets")
    )


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel | None = None,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Redact the `scan_secrets` matches in `text`, preserving all rows, columns and nulls."""
    model = model or fit_randomness_model(generate_labelled_samples(docs))
    text = col("text")
    return docs.withColumn(
        "text", replace_spans(text, find_secret_spans(text, model), placeholder)
    )
