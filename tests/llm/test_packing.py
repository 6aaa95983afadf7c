"""Test that harmonic packing preserves token IDs, respects capacity and keeps padding low."""

from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from hireloom.llm.packing import HarmonicPacker, assemble_sequences, pack_documents
from hireloom.llm.queries import packed_segments
from hireloom.sources.literals import create_inline_table
from tests.comparison import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.plans import physical_plan


def sequence_lengths(segments):
    """Yield the length of each sequence after asserting that its segments are contiguous."""
    sequences = defaultdict(list)
    for segment in segments:
        sequences[segment.sequence_id].append((segment.offset, segment.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1]))
        yield sum(lengths)


@pytest.mark.parametrize("max_padding", [0, 0.03, 1])
def test_segment_count_per_sequence_matches_size_class(max_padding):
    packer = HarmonicPacker(1000, max_padding)
    lengths = np.random.default_rng(1).integers(1, 1500, size=2000).tolist()
    completed = [
        seq
        for n, length in enumerate(lengths)
        for seq in packer.add(n, np.arange(length))
    ]
    flushed = packer.finish()
    assert all(
        1000 // segment.length == len(seq) for seq in completed for segment in seq
    )
    assert min(sum(segment.length for segment in seq) for seq in completed) >= 1000 * (
        1 - max_padding
    )
    assert (
        max(sum(segment.length for segment in seq) for seq in completed + flushed)
        <= 1000
    )

    segments = sorted(segment for seq in completed + flushed for segment in seq)
    assert b"".join(segment.ids for segment in segments) == b"".join(
        map(np.arange, lengths)
    )
    if max_padding == 1:
        assert len(segments) == sum(-(-length // 1000) for length in lengths)


def test_packs_edge_case_rows_losslessly_without_shuffle(odd_docs, no_docs, vocabulary):
    packed_df = pack_documents(odd_docs, vocabulary, end_id=2, capacity=512).coalesce(1)
    segments = packed_df.collect()
    tokenizer = Tokenizer.from_file(str(vocabulary))
    assert "Exchange" not in physical_plan(packed_df)
    assert max(sequence_lengths(segments)) == 512

    encoded = [
        (n, tokenizer.encode(text or "").ids + [2]) for n, text in EDGE_CASE_ROWS
    ]
    assert Counter(
        (segment.doc_id, segment.doc_tokens, *entry)
        for segment in segments
        for entry in enumerate(
            np.frombuffer(segment.ids, "<u4").tolist(), segment.start
        )
    ) == Counter(
        (n, len(ids), *entry) for n, ids in encoded for entry in enumerate(ids)
    )
    assert pack_documents(no_docs, vocabulary, end_id=2).isEmpty()


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    def to_bytes(*values):
        return np.array(values, "<u4").tobytes()

    rows = [
        (0, 2, 1, 8, to_bytes(7)),
        (0, 0, 2, 9, to_bytes(5, 6)),
        (1, 0, 4, None, to_bytes(1, 2, 3, 4)),
    ]
    schema = (
        "sequence_id bigint, offset bigint, length bigint, doc_id bigint, ids binary"
    )
    assert_rows_equal(
        assemble_sequences(
            create_inline_table(spark, rows, schema), pad_id=300, capacity=5
        ),
        [
            (0, [9, 8], [0, 2], 3, to_bytes(5, 6, 7, 300, 300)),
            (1, [None], [0], 4, to_bytes(1, 2, 3, 4)),
        ],
    )


def test_sample_packs_with_under_one_percent_padding(spark, medium_dir, vocabulary):
    segments = packed_segments(spark, medium_dir, vocabulary.parent).collect()
    lengths = list(sequence_lengths(segments))
    assert sum(lengths) == sum(
        {segment.doc_id: segment.doc_tokens for segment in segments}.values()
    )
    assert max(lengths) == 4096 and sum(lengths) > 0.99 * 4096 * len(lengths)
