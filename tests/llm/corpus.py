"""Helpers for building small test corpora. All text, hosts and credentials are synthetic."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hireloom.sources.literals import create_inline_table

SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa ze lon mir tas".split()

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "carried count held_out host ids kept matches node partition quality row score signals start "
    "text_key verdict votes word a.b"
).split()


def generate_text(
    seed: int, num_words: int = 120, syllables: list[str] = SYLLABLES
) -> str:
    """Generate sentences of synthetic words. Different seeds produce unrelated texts."""
    rng = Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words))


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace `num_replacements` randomly chosen words in `text`."""
    rng, words = Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = rng.choice(["other", f"new{rng.randrange(10**6)}"])
    return " ".join(words)


LONG_TEXT = generate_text(0, 60_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "É😀 b\xa0c\x1cd\x85e ΟΔΟΣ é \x00 x"),
    (6, LONG_TEXT),
    (7, generate_text(7)),
    (7, generate_text(7)),
    (7, generate_text(8)),
    (None, generate_text(9)),
    (None, None),
    (-(2**62), generate_text(10)),
]


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from (doc_id, text) tuples."""
    return create_inline_table(spark, rows, "doc_id bigint, text string").coalesce(2)


def make_pages_df(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from (page_id, url, html) tuples."""
    return create_inline_table(
        spark, rows, "page_id bigint, url string, html string"
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))
