"""Write a corpus as shards of bit-packed token ids, and read it back.

Each task attempt writes uniquely named shards, and Spark commits a manifest of the shards from
successful attempts. Orphaned files from a lost executor are therefore never read, and shards need
no renaming. The folder may be on any file system that PyArrow can access from the executors.
"""

import re
import uuid
from collections.abc import Iterator
from os import PathLike, fspath
from urllib.parse import quote

import numpy as np
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from hireloom.llm.arrays import iter_chunk_bounds, to_binary
from hireloom.llm.tasks import Batches, select_id_and_text, map_chunks
from hireloom.llm.token_shard import ShardReader, ShardWriter
from hireloom.llm.tokenization import (
    ENCODING_CHUNK_BYTES,
    encoder_for,
    broadcast_tokenizer,
)
from hireloom.session import shuffle_partitions
from hireloom.sources import files

MANIFEST = "manifest"
SHARD_TOKENS = 2**28
TOKENS_PER_BATCH = 2**20


def write_token_files(
    docs: DataFrame,
    folder: str | PathLike,
    tokenizer_file: str | PathLike,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each `text`, append `end_id`, and write the token ids in ascending `doc_id` order.

    Token ids use the minimum bit width that fits the vocabulary. A task rolls over to a new shard
    once it has written `shard_tokens` tokens. Documents are never split across shards.

    Null or empty text is encoded as just `end_id`. Every row is written, including duplicates. Null
    document ids sort first, and ties are broken by a hash of the text. Other columns are ignored,
    and empty input produces an empty manifest. Fails if the folder already has a manifest.
    """
    spark = docs.sparkSession
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer_file)
    uri = _arrow_uri(spark, folder)

    def write_shards(chunks: Batches) -> Iterator[dict]:
        encoder = encoder_for(tokenizer_bc.value)
        partition_id = TaskContext.get().partitionId()
        bit_width = max(encoder.largest_id, end_id, 1).bit_length()
        file_system, path = FileSystem.from_uri(uri)
        file_system.create_dir(path)
        encoded = (
            (chunk["doc_id"], *encoder.encode(chunk["text"], end_id))
            for chunk in chunks
        )
        for shard_index, batch in enumerate(encoded):
            name = (
                f"{partition_id:07d}-{shard_index:05d}-{uuid.uuid4().hex[:12]}.tokens"
            )
            with file_system.open_output_stream(files.child(path, name)) as stream:
                shard = ShardWriter(stream, bit_width)
                shard.add(*batch)
                while shard.n_tokens < shard_tokens and (batch := next(encoded, None)):
                    shard.add(*batch)
                shard.finish()
            yield {"shard": [name], "n_tokens": [shard.n_tokens]}

    # Include the text hash in the partition key to spread a skewed id across multiple tasks.
    keys = ["doc_id", xxhash64("text")]
    sorted_df = (
        select_id_and_text(docs).repartitionByRange(*keys).sortWithinPartitions(*keys)
    )
    manifest_df = map_chunks(
        sorted_df,
        write_shards,
        "shard string, n_tokens bigint",
        chunk_bytes=ENCODING_CHUNK_BYTES,
    )
    manifest_df.write.parquet(files.child(fspath(folder), MANIFEST))


def read_manifest(spark: SparkSession, folder: str | PathLike) -> DataFrame:
    """Return each `shard` in the manifest with its `n_tokens` and global token offset `start`."""
    manifest_df = spark.read.parquet(files.child(fspath(folder), MANIFEST))
    running_total = F.sum("n_tokens").over(Window.orderBy("shard"))
    return manifest_df.withColumn("start", running_total - col("n_tokens"))


def read_token_files(spark: SparkSession, folder: str | PathLike) -> DataFrame:
    """Read each document's `doc_id`, global token offset `start`, `n_tokens` and `ids`.

    Token ids are returned as little-endian unsigned 32-bit integers.
    """
    uri = _arrow_uri(spark, folder)

    def read_shards(chunks: Batches) -> Iterator[dict]:
        file_system, path = FileSystem.from_uri(uri)
        for entry in (entry for chunk in chunks for entry in chunk.to_pylist()):
            with file_system.open_input_file(files.child(path, entry["shard"])) as file:
                yield from _iter_document_batches(ShardReader(file), entry["start"])

    manifest_df = read_manifest(spark, folder).repartition(shuffle_partitions(spark))
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_chunks(manifest_df, read_shards, schema, by="shard")


def _iter_document_batches(shard: ShardReader, start: int) -> Iterator[dict]:
    token_counts = np.diff(shard.starts)
    for batch_start, batch_end in iter_chunk_bounds(token_counts, TOKENS_PER_BATCH):
        ids = shard.ids(shard.starts[batch_start], shard.starts[batch_end])
        yield {
            "doc_id": shard.doc_ids[batch_start:batch_end],
            "start": start + shard.starts[batch_start:batch_end],
            "n_tokens": token_counts[batch_start:batch_end],
            "ids": to_binary(ids, token_counts[batch_start:batch_end]),
        }


def _arrow_uri(spark: SparkSession, folder: str | PathLike) -> str:
    """Convert a folder path to a PyArrow-compatible URI."""
    qualified_path = files.qualify_path(spark, fspath(folder))
    return quote(re.sub(r"^s3[an]:", "s3:", qualified_path), safe=":/@")
