"""Encode texts as token ids using a tokenizer file from the `tokenizers` library."""

import os
from array import array
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from hireloom.llm.arrays import (
    append_to_rows,
    iter_chunk_bounds,
    concat_ranges,
    reduce_rows,
)
from hireloom.llm.words import split_words

# The dtype of the token ids stored in `ids` columns.
ID_TYPE = np.dtype("<u4")

ENCODING_CHUNK_BYTES = 4 * 1024 * 1024
BYTES_PER_CALL = 32 * 1024
REMEMBERED_WORDS = 1_500_000

# Synthetic text for which a whitespace-sensitive tokenizer produces different ids when encoding
# word by word than when encoding the whole string.
WHITESPACE_PROBE = (
    " In the  end,\tit's 12 34 of the\r\n\nwords\x0b\x0c \u0301e ΟΔΟΣ - - ok. "
)


def broadcast_tokenizer(
    spark: SparkSession, tokenizer_file: str | os.PathLike
) -> Broadcast:
    """Broadcast a tokenizer file's contents for the executors to load with `encoder_for`."""
    return spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )


class Encoder:
    """Tokenizer wrapper that caches token ids per word if the tokenizer ignores whitespace.

    The cache is bounded and is cleared when full, which does not affect the output.
    """

    def __init__(self, definition: str):
        # Disable tokenizer parallelism because each Spark task has a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._forget()
        probe = pa.array([WHITESPACE_PROBE])
        self.ignores_spacing = np.array_equal(
            self._whole(probe)[0], self._by_word(probe)[0]
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text counts, appending `end_id` to each text."""
        ids, counts = (
            self._by_word(texts) if self.ignores_spacing else self._whole(texts)
        )
        return append_to_rows(ids, counts, end_id), counts + 1

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.empty(0, ID_TYPE)]
        counts = np.empty(len(texts), np.int64)
        for start, stop in iter_chunk_bounds(
            pc.binary_length(texts).to_numpy(), BYTES_PER_CALL
        ):
            batch = texts[start:stop].to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            counts[start:stop] = list(map(len, id_lists))
            ids.append(np.fromiter(chain.from_iterable(id_lists), ID_TYPE))
        return np.concatenate(ids), counts

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        cache_indices = self._remember(words.spellings.cast(pa.string()))
        ids = np.frombuffer(self._ids, ID_TYPE)
        offsets = np.frombuffer(self._offsets, np.int64)
        starts = offsets[cache_indices]
        lengths = (offsets[cache_indices + 1] - starts)[words.codes]
        return ids[concat_ranges(starts[words.codes], lengths)], reduce_rows(
            lengths, words.counts
        )

    def _remember(self, distinct_words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, then return the cache index of every word."""
        if len(self._words) > REMEMBERED_WORDS or len(self._ids) > 8 * REMEMBERED_WORDS:
            self._forget()
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[cache_hits]] = cache_hits

        misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        ids, counts = self._whole(misses)
        self._words = (
            pa.chunked_array([*self._words.chunks, misses])
            if len(misses)
            else self._words
        )
        self._offsets.frombytes((len(self._ids) + counts.cumsum()).tobytes())
        self._ids.frombytes(ids.tobytes())
        return cache_indices

    def _forget(self) -> None:
        # These buffers grow in place. Copying them for each chunk would fragment the heap.
        self._words = pa.chunked_array([], pa.string())
        self._offsets, self._ids = array("q", [0]), array("I")


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the per-process encoder, so that its word cache is reused across tasks."""
    return Encoder(definition)
