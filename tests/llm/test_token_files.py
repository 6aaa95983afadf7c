"""Test tokenization, bit packing and token file round trips."""

import zlib
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hireloom.llm import token_files, tokenization
from hireloom.llm.queries import stored_token_ids
from hireloom.llm.token_files import read_manifest, read_token_files, write_token_files
from hireloom.llm.token_shard import (
    BLOCK_IDS,
    ShardReader,
    ShardWriter,
    pack_bits,
    unpack_bits,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text


@pytest.fixture(scope="module")
def encode(vocabulary):
    tokenizer = Tokenizer.from_file(str(vocabulary))
    return lambda text: np.array(
        tokenizer.encode(text or "").ids + [1], "<u4"
    ).tobytes()


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_word_cache_does_not_change_token_ids(vocabulary, monkeypatch, name, by_word):
    monkeypatch.setattr(tokenization, "REMEMBERED_WORDS", 150)
    tokenizer_json = vocabulary.with_stem(name).read_text(encoding="utf-8")
    encoder = tokenization.Encoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)
    assert encoder.ignores_spacing == by_word

    rng = Random(1)
    fragments = [*" \t\n\x0b\x1c\x85\xa0aAΣİß7'.\u0301😀", "'s", "the", "<|endoftext|>"]
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(30)
        ]
        ids, counts = encoder.encode(pa.array(texts), end_id=7)
        expected = [
            reference.encode(text, add_special_tokens=False).ids + [7] for text in texts
        ]
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )


@pytest.mark.parametrize("width", [1, 3, 8, 15, 16, 17, 31, 32])
def test_packs_ids_at_exact_bit_width(width):
    ids = np.append(
        np.random.default_rng(width).integers(2**width, size=100), 2**width - 1
    )
    packed = pack_bits(ids, width)
    expected_bits = sum(int(value) << (i * width) for i, value in enumerate(ids))
    assert packed == expected_bits.to_bytes(-(-101 * width // 8), "little")
    assert unpack_bits(packed, width, 13, 101).tolist() == ids[13:].tolist()
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(ids + 1, width)


def test_shard_supports_random_access_and_detects_corruption():
    counts = np.array([5, 2 * BLOCK_IDS, 1, 40])
    sink = pa.BufferOutputStream()
    ids = np.random.default_rng(1).integers(2**13, size=counts.sum())
    writer = ShardWriter(sink, 13)
    writer.add(pa.array([None, 10], pa.int64()), ids[:-41], counts[:2])
    writer.add(pa.array([20, 30]), ids[-41:], counts[2:])
    writer.finish()
    shard_bytes = sink.getvalue().to_pybytes()

    shard = ShardReader(pa.BufferReader(shard_bytes))
    assert shard.document(10).tolist() == ids[5:-41].tolist()
    assert (
        shard.ids(BLOCK_IDS - 2, BLOCK_IDS + 2).tolist()
        == ids[BLOCK_IDS - 2 :][:4].tolist()
    )
    with pytest.raises(KeyError):
        shard.document(25)

    # Simulate corruption with a flipped bit in the first block and a truncated file.
    corrupted_shard = ShardReader(
        pa.BufferReader(bytes([shard_bytes[0] ^ 1]) + shard_bytes[1:])
    )
    assert corrupted_shard.document(30).tolist() == ids[-40:].tolist()
    with pytest.raises(ValueError, match="Block 0"):
        corrupted_shard.document(10)
    with pytest.raises(ValueError, match="not a finished"):
        ShardReader(pa.BufferReader(shard_bytes[:-1]))


def test_edge_case_rows_round_trip_in_order_without_gaps(
    spark, odd_docs, vocabulary, encode, tmp_path
):
    output_dir = tmp_path / "token files"
    write_token_files(odd_docs, output_dir, vocabulary, end_id=1)
    (output_dir / "0000000-00000-of-a-lost-task.tokens").write_bytes(b"half")
    stored_df = read_token_files(spark, output_dir)
    assert_rows_equal(
        stored_df.select("doc_id", "ids"),
        [(n, encode(text)) for n, text in EDGE_CASE_ROWS],
    )

    doc_ids, starts, counts, _ = zip(
        *sorted(stored_df.collect(), key=lambda row: row.start)
    )
    assert doc_ids == (None, None, *sorted(n for n, _ in EDGE_CASE_ROWS if n))
    assert starts == (0, *accumulate(counts[:-1]))
    assert sum(
        path.stat().st_size for path in output_dir.glob("*.tokens")
    ) < 2.01 * sum(counts)
    with pytest.raises(Exception, match="already exists"):
        write_token_files(odd_docs, output_dir, vocabulary, end_id=1)


def test_task_rolls_over_to_new_shard_at_token_limit(
    spark, vocabulary, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_files, "ENCODING_CHUNK_BYTES", 1500)
    docs_df = make_documents_df(
        spark, [(n, generate_text(n)) for n in reversed(range(40))]
    )
    write_token_files(docs_df, tmp_path, vocabulary, end_id=2**16, shard_tokens=1)
    assert read_manifest(spark, tmp_path).count() >= 20
    stored_rows = sorted(
        read_token_files(spark, tmp_path).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in stored_rows] == list(range(40))
    assert {np.frombuffer(row.ids, "<u4")[-1] for row in stored_rows} == {2**16}


def test_empty_input_produces_no_shards(spark, no_docs, vocabulary, tmp_path):
    write_token_files(no_docs, tmp_path, vocabulary, end_id=1)
    assert read_token_files(spark, tmp_path).isEmpty()


def test_sample_documents_round_trip(spark, sample_dir, encode):
    docs = sorted(spark.read.parquet(f"{sample_dir}/documents.parquet").collect())
    encoded = [encode(row.text) for row in docs]
    counts = [len(ids) // 4 for ids in encoded]
    starts = accumulate(counts, initial=0)
    expected = zip(
        (row.doc_id for row in docs), starts, counts, map(zlib.crc32, encoded)
    )
    assert_rows_equal(stored_token_ids(spark, sample_dir), expected)
