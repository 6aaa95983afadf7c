"""Harmonic bin packing of tokenized documents into training sequences (Lee and Lee, 1985).

A segment longer than 1/(k+1) and at most 1/k of the sequence capacity is in size class k, and a
sequence holds exactly k segments of that class. Segments are classified independently, so each task
packs its rows as it reads them, with one open sequence per class and no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from os import PathLike
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    spark_partition_id,
    struct,
    when,
)

from hireloom.llm.arrays import counts_to_offsets
from hireloom.llm.tasks import Batches, select_id_and_text, map_chunks
from hireloom.llm.tokenization import (
    ENCODING_CHUNK_BYTES,
    ID_TYPE,
    encoder_for,
    broadcast_tokenizer,
)

SEQUENCE_TOKENS = 4096
MAX_PADDING = 0.03
SEQUENCES_PER_PARTITION = 2**32
SEGMENT_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, "
    "sequence_id bigint, offset bigint"
)


class Segment(NamedTuple):
    """A slice of `length` token ids from a document, beginning at offset `start`."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


class HarmonicPacker:
    """Splits documents into segments sized to limit padding, and packs them into sequences."""

    def __init__(self, capacity: int, max_padding: float):
        self._capacity = capacity
        self._open: dict[int, list[Segment]] = defaultdict(list)
        lengths = np.arange(1, capacity + 1)
        within_padding_limit = capacity % lengths <= max_padding * capacity
        self._longest_within = [
            0,
            *np.maximum.accumulate(lengths * within_padding_limit).tolist(),
        ]

    def add(self, doc_id: int | None, ids: np.ndarray) -> list[list[Segment]]:
        """Add a document and return any sequences it completes."""
        completed, start = [], 0
        while start < len(ids):
            length = self._longest_within[min(len(ids) - start, self._capacity)]
            segment = Segment(
                doc_id, start, length, len(ids), ids[start : start + length].tobytes()
            )
            size_class = self._capacity // length
            self._open[size_class].append(segment)
            if len(self._open[size_class]) == size_class:
                completed.append(self._open.pop(size_class))
            start += length
        return completed

    def finish(self) -> list[list[Segment]]:
        """Flush the open sequences (at most one per class), repacked by first-fit decreasing."""
        segments = [segment for sequence in self._open.values() for segment in sequence]
        sequences = [[] for _ in self._open]
        remaining = [self._capacity] * len(self._open)
        for segment in sorted(segments, key=lambda segment: -segment.length):
            idx = next(
                (i for i, free in enumerate(remaining) if free >= segment.length),
                len(remaining),
            )
            if idx == len(remaining):
                sequences.append([])
                remaining.append(self._capacity)
            sequences[idx].append(segment)
            remaining[idx] -= segment.length
        self._open.clear()
        return [sequence for sequence in sequences if sequence]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | PathLike,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and pack into sequences of at most `capacity` tokens.

    A document is split if it exceeds the capacity, or if a sequence of segments of its length would
    have a padding fraction above `max_padding`. Set it to 1 to never split a document that fits.

    Returns one row per segment: `doc_id`, `start` and `length` within the document, `doc_tokens`,
    `ids` (little-endian uint32), `sequence_id`, and `offset` within the sequence. Sequence ids are
    unique but not consecutive. The assignment of segments to sequences depends on the input's
    partitioning and row order, so use a materialized table to keep task retries deterministic.

    A null or empty text yields just `end_id`. Every row is packed, including rows with null or
    duplicate ids. Other columns are ignored, and empty input returns no segments.
    """
    if capacity < 1 or max_padding < 0:
        raise ValueError(
            "The capacity must be positive and the padding must not be negative"
        )
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def pack_partition(chunks: Batches) -> Iterator[dict]:
        encoder = encoder_for(tokenizer_broadcast.value)
        packer = HarmonicPacker(capacity, max_padding)
        first_id = n_emitted = 0
        for chunk in chunks:
            first_id = chunk["partition"][0].as_py() * SEQUENCES_PER_PARTITION
            ids, counts = encoder.encode(chunk["text"], end_id)
            documents = zip(
                chunk["doc_id"].to_pylist(),
                np.split(ids, counts_to_offsets(counts)[1:-1]),
            )
            sequences = [
                sequence for document in documents for sequence in packer.add(*document)
            ]
            yield _sequences_to_columns(sequences, first_id + n_emitted)
            n_emitted += len(sequences)
        yield _sequences_to_columns(packer.finish(), first_id + n_emitted)

    texts = select_id_and_text(docs).withColumn("partition", spark_partition_id())
    return map_chunks(
        texts, pack_partition, SEGMENT_SCHEMA, chunk_bytes=ENCODING_CHUNK_BYTES
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per `sequence_id` with its `doc_ids`, `offsets`, `n_tokens` and padded `ids`.

    Sequences are padded to `capacity`, except power-of-two lengths, which can be batched as is.
    """
    sorted_segments = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = segments.groupBy("sequence_id").agg(
        sorted_segments.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        "n_tokens",
        rpad(
            concatenated_ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding
        ).alias("ids"),
    )


def _sequences_to_columns(
    sequences: Iterable[list[Segment]], first_id: int
) -> dict[str, list]:
    rows = []
    for sequence_id, segments in enumerate(sequences, first_id):
        offset = 0
        for segment in segments:
            rows.append((*segment, sequence_id, offset))
            offset += segment.length
    column_names = (*Segment._fields, "sequence_id", "offset")
    return {name: [row[idx] for row in rows] for idx, name in enumerate(column_names)}
