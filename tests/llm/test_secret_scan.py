"""Test secret detection against a reference matcher. All keys and passwords here are fake."""

from hashlib import sha256
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pytest
from pyspark.sql.functions import avg, lit, sign, size

from hireloom.llm.queries import secret_findings
from hireloom.llm.randomness import (
    fit_randomness_model,
    generate_labelled_samples,
    encode_transitions,
)
from hireloom.llm.secret_scan import redact_secrets, scan_secrets
from hireloom.sources.literals import create_inline_table
from tests.comparison import assert_rows_equal
from tests.llm.brute_force import find_known_secrets
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.plans import assert_scalable

HEX = "0123456789abcdef" * 2
FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
NON_SECRET_TEXT = """
    internationalization counterrevolutionary Donaudampfschifffahrt getElementsByTagName
    NullPointerException MAXIMUM_QUEUE_DEPTH docs/guides/getting-started shopping_cart_total
    background-position-x XMLHttpRequestUpload annual-report-2023-final 4000123412341234
    ------------------------ aaaaaaaaaaaaaaaaaaaa
""".split()


@pytest.fixture(scope="module")
def model(odd_docs):
    return fit_randomness_model(generate_labelled_samples(odd_docs))


def test_known_pattern_spans_match_reference(spark, model):
    rng = Random(1)
    fragments = [
        "token",
        "PassWd",
        "API_key",
        "apikey",
        "ſecret",
        "=",
        " = ",
        ":",
        '"',
        "'",
        " ",
        "\n",
    ]
    fragments += [
        "token=",
        "abc",
        "x.y-z+",
        "😀é",
        HEX[:12],
        HEX,
        FAKE_ACCESS_KEY[:10],
        FAKE_ACCESS_KEY,
        "AKIA",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(500)]
    texts += ["token=token: abcdefg", LONG_TEXT + HEX, f"é {HEX} " * 5000]
    for doc_id, secrets in scan_secrets(
        make_documents_df(spark, enumerate(texts)), model
    ).collect():
        assert [tuple(s) for s in secrets if s.kind != "random"] == find_known_secrets(
            texts[doc_id]
        )


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    cases = {
        f'😀 Token = "{HEX}"': (1, 0, 1, "assign:2:43,hex:11:43"),
        f"secret=short api_key:{FAKE_ACCESS_KEY}": (
            1,
            1,
            0,
            "assign:13:41,access:21:41",
        ),
        None: (0, 0, 0, ""),
    }
    make_documents_df(spark, enumerate(cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (doc_id, *counts, sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (*counts, spans) in enumerate(cases.values())
    ]
    assert_rows_equal(secret_findings(spark, str(tmp_path)).drop("n_random"), expected)


def test_distinguishes_random_strings_from_identifiers(spark, model):
    rng = Random(2)
    alphabets = [
        ascii_letters + digits + "+/",
        ascii_uppercase + digits,
        ascii_lowercase + digits,
    ]
    rows = [(1, "".join(rng.choices(alphabet, k=32))) for alphabet in alphabets * 100]
    findings_df = scan_secrets(
        make_documents_df(spark, rows + [(0, word) for word in NON_SECRET_TEXT]), model
    )
    detection_rates = dict(
        findings_df.groupBy("doc_id").agg(avg(size("secrets"))).collect()
    )
    assert detection_rates[0] == 0 and detection_rates[1] > 0.95


def test_randomness_model_learns_from_provided_labels(spark):
    rows = [
        (True, "abab" * 50),
        (False, "aabb" * 50),
        (None, "ab"),
        (True, None),
        (False, "é"),
    ]
    samples_df = create_inline_table(spark, rows, "is_random boolean, value string")
    log_ratio = fit_randomness_model(samples_df).log_ratio
    signs = [
        sign(log_ratio(encode_transitions(lit(text)))) for text in ("baba", "aaaa", "")
    ]
    assert_rows_equal(spark.range(1).select(signs), [(1.0, -1.0, 0.0)])


def test_redaction_replaces_only_secrets(spark, model):
    cases = {
        f'\ufeff😀 token = "{HEX}" é': '\ufeff😀 token = "[SECRET]" é',
        f"{FAKE_ACCESS_KEY} and secret:{FAKE_ACCESS_KEY}.{HEX}.z": "[SECRET] and secret:[SECRET]",
        "use q8ZrT3kLx0Vw7NbYp2Hs9DfG here": "use [SECRET] here",
        f"é {HEX}" * 5000: "é [SECRET]" * 5000,
    }
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*enumerate(cases), *EDGE_CASE_ROWS])
    )
    expected = [
        (*row, *CONFLICTING_COLUMNS)
        for row in [*enumerate(cases.values()), *EDGE_CASE_ROWS]
    ]
    assert_rows_equal(redact_secrets(docs_df, model), expected)


def test_edge_case_rows_have_no_secrets(odd_docs, no_docs, model):
    assert_rows_equal(
        scan_secrets(odd_docs, model), [(n, []) for n, _ in EDGE_CASE_ROWS]
    )
    assert scan_secrets(no_docs).isEmpty()


def test_scans_sample_without_python_udfs(spark, medium_dir):
    def build_expected_row(doc_id, text):
        spans = find_known_secrets(text, whole_matches=True)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        return (
            doc_id,
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
            0,
        )

    findings_df = secret_findings(spark, medium_dir)
    assert_scalable(findings_df)
    docs_df = spark.read.parquet(f"{medium_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    assert_rows_equal(
        findings_df, [build_expected_row(*row) for row in docs_df.collect()]
    )
