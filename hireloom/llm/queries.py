"""Named queries that apply the corpus operators to the tables in a data directory.

The input tables are `documents` (doc_id, text), `pages` (page_id, url, html), `labels` (doc_id,
toxic) and `benchmark` (item_id, text). See each operator for how it handles nulls and duplicates.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from hireloom.functions.columns import is_true
from hireloom.llm.decontamination import find_contamination
from hireloom.llm.extraction import extract_main_text
from hireloom.llm.language_model import score_documents
from hireloom.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from hireloom.llm.packing import pack_documents
from hireloom.llm.quality_rules import assess_quality
from hireloom.llm.secret_scan import SECRET_KINDS, RANDOM_KIND, scan_secrets
from hireloom.llm.token_files import read_token_files, write_token_files
from hireloom.llm.toxicity import fit_toxicity_model, score_toxicity
from hireloom.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from hireloom.sources.scratch import create_session_folder
from hireloom.sources.stores import open_store

TOKENIZER_NAME = "word_bpe_49k.json"
FILE_END_ID = 1
PACKED_END_ID = 2
TOXICITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
NEAR_DUPLICATE_CONFIG = SimilarityConfig(shingle_words=3, threshold=0.85)
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text, with boilerplate removed, and its length."""
    extracted_df = extract_main_text(open_store(spark, data_dir).read("pages"))
    return extracted_df.withColumn("n_chars", length("text").cast("bigint"))


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write bit-packed token files, then read back each document's offset, length and checksum."""
    folder = output_dir or create_session_folder(spark, "token-files")
    docs = _read_documents(spark, data_dir)
    write_token_files(docs, folder, resolve_tokenizer_file(tokenizer_dir), FILE_END_ID)
    tokens_df = read_token_files(spark, folder)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one fifth of the labels from training."""
    docs = _read_documents(spark, data_dir)
    held_out = is_held_out(TOXICITY_FOLDS)
    model = fit_toxicity_model(
        docs, open_store(spark, data_dir).read("labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scored_df = score_toxicity(docs, model)
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "log_ratio"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability, holding out one tenth from training."""
    return score_documents(
        _read_documents(spark, data_dir), is_held_out(LANGUAGE_MODEL_FOLDS)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by `URL_RULES`, falling back to host reputation."""
    return classify_urls(open_store(spark, data_dir).read("pages"), URL_RULES)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, filter result and quality score."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    quality_df = assess_quality(_read_documents(spark, data_dir))
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates using `NEAR_DUPLICATE_CONFIG` and flag each group's representative."""
    groups_df = group_near_duplicates(
        _read_documents(spark, data_dir), NEAR_DUPLICATE_CONFIG
    )
    return groups_df.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and list the matching items and spans."""
    benchmark_df = open_store(spark, data_dir).read("benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark_df).select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size(array_distinct("matches.item_id")).cast("bigint").alias("n_items"),
        _format_structs(col("matches"), "item_id", "start", "end", "edits").alias(
            "matches"
        ),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, spans, and a hash of the known-pattern spans.

    Spans cover the whole match, so an assignment's span starts at the key name.
    """
    secrets = col("secrets")

    def count_secrets(kind: str) -> Column:
        spans = F.filter(secrets, lambda span: span["kind"] == kind)
        return size(spans).cast("bigint").alias(f"n_{kind}")

    *known_counts, random_count = map(count_secrets, SECRET_KINDS)
    known_spans = F.filter(secrets, lambda span: span["kind"] != RANDOM_KIND)
    return scan_secrets(_read_documents(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *known_counts,
        sha2(_format_structs(known_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_structs(secrets, "kind", "start", "end").alias("spans"),
        random_count,
    )


def packed_segments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document segment in the 4,096-token training sequences."""
    return pack_for_training(_read_documents(spark, data_dir), tokenizer_dir).drop(
        "ids"
    )


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences and return the segments with their token ids and checksums."""
    segments_df = pack_documents(
        docs, resolve_tokenizer_file(tokenizer_dir), PACKED_END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return segments_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def resolve_tokenizer_file(tokenizer_dir: str | None = None) -> Path:
    """Return the tokenizer file path in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def is_held_out(n_folds: int) -> Column:
    """Return whether `doc_id` hashes to the first of `n_folds` folds. False for null ids."""
    return is_true(crc32(col("doc_id").cast("string")) % n_folds == 0)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_store(spark, data_dir).read("documents")


def _format_structs(structs: Column, *fields: str) -> Column:
    """Format an array of structs as comma-separated entries with colon-separated fields."""

    def format_struct(struct: Column) -> Column:
        return array_join(
            array(*(struct[name].cast("string") for name in fields)), ":", ""
        )

    return array_join(transform(structs, format_struct), ",")
