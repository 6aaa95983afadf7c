"""Distinguish random strings from ordinary identifiers using character-level Markov models.

Spark counts character transitions in labelled samples. The log-likelihood ratio of each character
pair is then embedded in the query as a literal. Only built-in Spark functions are used.
"""

from collections import Counter
from dataclasses import dataclass
from itertools import product
from math import log
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    base64,
    col,
    concat,
    concat_ws,
    create_map,
    explode,
    get,
    initcap,
    instr,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sha1,
    sha2,
    split,
    substring_index,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from hireloom.llm.fitting import sample_training_rows
from hireloom.llm.spans import let

CHARACTER_CLASSES = (ascii_lowercase, ascii_uppercase, digits, "/_-", "+=")
ALPHABET = "".join(CHARACTER_CLASSES)
CLASS_OF = [class_id for class_id, chars in enumerate(CHARACTER_CLASSES) for _ in chars]
# Interpolation weight of the character-class model in each transition probability. It prevents
# words in languages missing from the training samples from being classified as random.
CLASS_WEIGHT = 0.5

MAX_SAMPLED_DOCUMENTS = 1000
MAX_PHRASES = 10_000
PHRASE = r"\b[A-Za-z]{2,20} [A-Za-z]{2,20} [A-Za-z]{2,20}\b"

# Common source code words, used to generate identifiers regardless of the corpus domain.
CODE_WORDS = """
    abstract account address application array async authentication backup balance buffer build
    cache callback check class client column command component config connection content context
    controller count create customer database default delete display document download element
    error event exception execute factory field file filter format function get group handler
    header http image index input instance interface item java json key length library line list
    load local logger manager mapping max message method model module name network node number
    object option output package page parameter path payment policy process project property
    provider public query queue read request resource response result retry schema security server
    service session set size source status storage stream string system table template test thread
    timeout type update user util validate value version view window worker write
""".split()
NUM_CODE_PHRASES = 4000


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition log-likelihood ratios of random strings versus ordinary identifiers."""

    log_ratios: tuple[float, ...]

    def log_ratio(self, transitions: Column) -> Column:
        """Sum the log-likelihood ratios of `encode_transitions` output; positive favours random."""
        serialized = ",".join(f"{ratio:.2f}" for ratio in self.log_ratios)
        lookup = split(lit(serialized), ",").cast("array<double>")
        return aggregate(transitions, lit(0.0), lambda acc, pair: acc + lookup[pair])


def encode_transitions(value: Column) -> Column:
    """Encode each pair of adjacent characters as an integer, if both are in `ALPHABET`."""

    def to_pairs(codes: Column) -> Column:
        return transform(
            codes, lambda code, i: code * len(ALPHABET) + get(codes, i + 1)
        )

    def to_code(char: Column) -> Column:
        position = instr(lit(ALPHABET), char)
        return when(position > 0, position - 1)

    return F.filter(
        let(transform(split(value, ""), to_code), to_pairs), lambda x: x.isNotNull()
    )


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit the model on `value` and its `is_random` label, skipping rows where either is null."""
    pairs_df = samples.select(
        "is_random", explode(encode_transitions(col("value"))).alias("pair")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, pair, count in (
        pairs_df.dropna().groupBy("is_random", "pair").count().collect()
    ):
        counts[is_random][divmod(pair, len(ALPHABET))] = count
    probs = zip(
        _transition_probabilities(counts[True]),
        _transition_probabilities(counts[False]),
    )
    return RandomnessModel(
        tuple(log(p_random / p_ordinary) for p_random, p_ordinary in probs)
    )


def generate_labelled_samples(
    docs: DataFrame,
    max_documents: int = MAX_SAMPLED_DOCUMENTS,
    max_phrases: int = MAX_PHRASES,
) -> DataFrame:
    """Generate synthetic training samples for a corpus without manual labels.

    Ordinary identifiers are built from `CODE_WORDS` and from up to `max_phrases` phrases sampled
    from about `max_documents` documents. An equal number of random strings are built from hash
    digests, using alphabets common in secret keys.
    """
    extracted = explode(regexp_extract_all("text", lit(PHRASE), 0)).alias("phrase")
    sampled_df = (
        sample_training_rows(docs, "doc_id", max_documents).select(extracted).distinct()
    )
    vocab = split(lit(" ".join(CODE_WORDS)), " ")
    words = (vocab[pmod(F.hash("id", lit(n)), lit(len(CODE_WORDS)))] for n in range(3))
    synthetic_df = docs.sparkSession.range(NUM_CODE_PHRASES).select(
        concat_ws(" ", *words)
    )
    phrases_df = (
        sampled_df.orderBy(xxhash64("phrase")).limit(max_phrases).union(synthetic_df)
    )

    phrase = lower("phrase")
    by_label = create_map(
        lit(False), _identifier(phrase), lit(True), _random_string(phrase)
    )
    return phrases_df.select(explode(by_label).alias("is_random", "value"))


def _identifier(phrase: Column) -> Column:
    def join_words(words: Column, separator: str) -> Column:
        return replace(words, lit(" "), lit(separator))

    number = pmod(xxhash64(phrase), lit(2100)).cast("string")
    return _choose_by_hash(
        phrase,
        *(join_words(phrase, separator) for separator in ("", "_", "-", "/")),
        join_words(initcap(phrase), ""),
        join_words(upper(phrase), "_"),
        concat(join_words(initcap(phrase), ""), number),
        concat_ws(
            "_", join_words(phrase, "_"), number, substring_index(phrase, " ", 1)
        ),
        concat_ws("-", join_words(phrase, "-"), number, reverse(number)),
    )


def _random_string(phrase: Column) -> Column:
    hex_digest = sha1(phrase)
    base64_digest = base64(unhex(sha2(phrase, 256)))
    return _choose_by_hash(
        phrase,
        hex_digest,
        upper(hex_digest),
        base64_digest,
        translate(base64_digest, "+/=", "-_"),
        translate(base64_digest, "+/=", ""),
        regexp_replace(base64_digest, "[^A-Z0-9]", ""),
        regexp_replace(base64_digest, "[^a-z0-9]", ""),
    )


def _choose_by_hash(key: Column, *choices: Column) -> Column:
    return array(*choices)[pmod(F.hash(key), lit(len(choices)))]


def _transition_probabilities(counts: Counter) -> list[float]:
    """Return character transition probabilities, smoothed with character-class probabilities."""
    totals = Counter()
    class_counts = Counter()
    class_totals = Counter()
    for (src, dst), count in counts.items():
        totals[src] += count
        class_counts[CLASS_OF[src], CLASS_OF[dst]] += count
        class_totals[CLASS_OF[src]] += count

    def estimate_probability(src: int, dst: int) -> float:
        src_cls, dst_cls = CLASS_OF[src], CLASS_OF[dst]
        p_class = (class_counts[src_cls, dst_cls] + 1) / (
            class_totals[src_cls] + len(CHARACTER_CLASSES)
        )
        p_backoff = p_class / len(CHARACTER_CLASSES[dst_cls])
        p_char = (counts[src, dst] + len(ALPHABET) * p_backoff) / (
            totals[src] + len(ALPHABET)
        )
        return CLASS_WEIGHT * p_backoff + (1 - CLASS_WEIGHT) * p_char

    return [
        estimate_probability(*pair) for pair in product(range(len(ALPHABET)), repeat=2)
    ]
