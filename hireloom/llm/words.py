"""Split texts into dictionary-encoded words, so each distinct word is processed once per batch."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from hireloom.llm.arrays import reduce_rows


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts.

    Attributes:
        spellings: The distinct words.
        codes: The index into `spellings` of each word occurrence.
        counts: The number of words in each text.
    """

    spellings: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace. A null text has no words."""
    return dictionary_encode_lists(pc.ascii_split_whitespace(texts))


def dictionary_encode_lists(lists: pa.Array) -> Words:
    """Flatten and dictionary-encode lists of strings, dropping empty strings."""
    values = lists.flatten()
    counts = lists.value_lengths().fill_null(0).to_numpy()
    non_empty = pc.binary_length(values).to_numpy() > 0
    if not non_empty.all():
        values = values.filter(non_empty)
        counts = reduce_rows(non_empty, counts)
    encoded = values.dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), counts.astype(np.int64)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string, deterministic across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(strings))
