"""Count-based quality signals, computed over the full text of each document."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from hireloom.llm.arrays import counts_to_row_indices, concat_ranges, reduce_rows
from hireloom.llm.tasks import make_text_udf, to_struct
from hireloom.llm.words import dictionary_encode_lists, split_words

REPEAT_WINDOW = 8

# Signal names mapped to the regexes applied to each word.
CHARACTER_PATTERNS = {"n_symbols": r"[#*$%&|<>]", "n_marks": r"[^\pL\pM\pN]"}
WORD_PATTERNS = {
    "n_lettered_words": r"\pL",
    "n_sentence_ends": r"[.!?。！？]['\")”»]?$",
}

SIGNALS = (
    "n_words",
    "word_chars",
    *CHARACTER_PATTERNS,
    *WORD_PATTERNS,
    "n_upper_words",
    "n_distinct_words",
    "top_word_count",
    "n_echo_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)


def text_signals(spark: SparkSession, text: Column | str) -> Column:
    """Return a struct of `SIGNALS` for `text`. All counts are 0 for null or empty text.

    `n_echo_words` counts words equal to the previous word. `n_repeat_words` counts words covered by
    an 8-gram that occurs more than once in the text. Blank lines are ignored, and `n_dup_lines`
    counts every occurrence of a line after the first.
    """
    schema = ", ".join(f"{name} bigint" for name in SIGNALS)
    return make_text_udf(spark, _compute_signals, schema)(text)


def _compute_signals(texts: pa.Array) -> pa.Array:
    vocab, codes, counts = split_words(texts)

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return reduce_rows(vocab_values.to_numpy(zero_copy_only=False)[codes], counts)

    signals = {
        "n_words": counts,
        "word_chars": sum_per_text(pc.utf8_length(vocab)),
        "n_upper_words": sum_per_text(pc.utf8_is_upper(vocab)),
        **_repetition_signals(codes, counts),
        **_line_signals(texts),
    }
    # Most words are purely alphabetic, so collapse those to one placeholder to reduce regex work.
    word_shapes = pc.if_else(pc.utf8_is_alpha(vocab), "a", vocab).dictionary_encode()
    for name, pattern in CHARACTER_PATTERNS.items():
        matches = pc.count_substring_regex(word_shapes.dictionary, pattern)
        signals[name] = sum_per_text(matches.take(word_shapes.indices))
    for name, pattern in WORD_PATTERNS.items():
        matches = pc.match_substring_regex(word_shapes.dictionary, pattern)
        signals[name] = sum_per_text(matches.take(word_shapes.indices))
    return to_struct({name: signals[name] for name in SIGNALS})


def _repetition_signals(codes: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    row_indices = counts_to_row_indices(counts)
    word_ids, pairs = _factorize_pairs(row_indices, codes)
    frequencies = np.bincount(word_ids)
    n_distinct = np.bincount(pairs >> 32, minlength=len(counts))

    # An n-gram repeats only if both halves do, so prune unique n-grams and double n on each pass.
    remaining = counts[row_indices] - concat_ranges(0, counts)
    starts = np.arange(len(word_ids))
    ngram_ids = word_ids
    n = 1
    while True:
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
        if n == REPEAT_WINDOW:
            break
        id_by_pos = np.full(len(word_ids) + n, -1)
        id_by_pos[starts] = ngram_ids
        starts = starts[(id_by_pos[starts + n] >= 0) & (remaining[starts] >= 2 * n)]
        ngram_ids = _factorize_pairs(id_by_pos[starts], id_by_pos[starts + n])[0]
        n = 2 * n
    is_covered = np.zeros(len(word_ids), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts + offset] = True

    return {
        "n_distinct_words": n_distinct,
        "top_word_count": reduce_rows(frequencies, n_distinct, np.maximum),
        "n_echo_words": reduce_rows(np.diff(word_ids, prepend=-1) == 0, counts),
        "n_repeat_words": reduce_rows(is_covered, counts),
    }


def _line_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    unique_lines, codes, counts = dictionary_encode_lists(pc.split_pattern(texts, "\n"))
    has_word = ~pc.ascii_is_space(unique_lines).to_numpy(zero_copy_only=False)[codes]
    _, pairs = _factorize_pairs(
        counts_to_row_indices(counts)[has_word], codes[has_word]
    )
    n_lines = reduce_rows(has_word, counts)
    n_distinct = np.bincount(pairs >> 32, minlength=len(counts))
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _factorize_pairs(
    high: np.ndarray, low: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a dictionary code per pair, and the distinct packed pairs in first-seen order."""
    encoded = pa.array((high << 32) | low).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary.to_numpy()
