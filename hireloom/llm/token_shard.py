"""A shard file format for bit-packed token ids that a training loop can read without Spark.

All numbers are little-endian. A shard contains these sections, in order:

    blocks          token ids, `width` bits each, least significant bit first, `block_ids` per block
    block offsets   int64: the start byte offset of each block, then the end offset of the last one
    checksums       int64: the CRC-32 of each block
    doc ids         int64, ascending; documents with a null id come first and have no entry
    doc starts      int64: the token offset of each document, then the total token count
    footer          see `FOOTER`
"""

import struct
import zlib

import numpy as np
import pyarrow as pa

from hireloom.llm.arrays import counts_to_offsets
from hireloom.llm.tokenization import ID_TYPE

MAGIC = b"HLTOKEN1"
# Bit width, ids per block, block count, document count, non-null doc id count, magic bytes.
FOOTER = struct.Struct("<5q8s")
INDEX_TYPE = np.dtype("<i8")
BLOCK_IDS = 16384


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """Pack each id into `width` bits, zero-padding the result to a byte boundary."""
    if len(ids) and int(ids.max()) >> width:
        raise ValueError(f"The id {ids.max()} does not fit into {width} bits")
    bits = np.unpackbits(ids.astype(ID_TYPE).view(np.uint8), bitorder="little")
    return np.packbits(bits.reshape(-1, 32)[:, :width], bitorder="little").tobytes()


def unpack_bits(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Unpack the ids in the index range [`start`, `stop`) from the output of `pack_bits`."""
    padded = bytes(packed) + bytes(8)
    word_at_byte = np.ndarray(len(packed) + 1, "<i8", padded, strides=1)
    bit_pos = np.arange(start * width, stop * width, width)
    return ((word_at_byte[bit_pos >> 3] >> (bit_pos & 7)) & ((1 << width) - 1)).astype(
        ID_TYPE
    )


class ShardWriter:
    """Streams pre-sorted documents into a shard. Only the index is held in memory."""

    def __init__(self, stream: pa.NativeFile, width: int):
        self._stream, self._width = stream, width
        self._waiting = np.empty(0, ID_TYPE)
        self._offsets, self._checksums = [0], []
        self._doc_ids, self._counts = [], []
        self.n_tokens = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray) -> None:
        """Append documents, given their concatenated token `ids` and per-document `counts`."""
        self._doc_ids.append(doc_ids.drop_null().to_numpy())
        self._counts.append(counts)
        self.n_tokens += len(ids)
        self._waiting = np.concatenate((self._waiting, ids))
        while len(self._waiting) >= BLOCK_IDS:
            self._write_block()

    def finish(self) -> None:
        """Write the last block, the index and the footer."""
        if len(self._waiting):
            self._write_block()
        doc_ids = np.concatenate(self._doc_ids)
        counts = np.concatenate(self._counts)
        for section in (
            self._offsets,
            self._checksums,
            doc_ids,
            counts_to_offsets(counts),
        ):
            self._stream.write(np.asarray(section, INDEX_TYPE).tobytes())
        sizes = (len(self._checksums), len(counts), len(doc_ids))
        self._stream.write(FOOTER.pack(self._width, BLOCK_IDS, *sizes, MAGIC))

    def _write_block(self) -> None:
        packed = pack_bits(self._waiting[:BLOCK_IDS], self._width)
        self._waiting = self._waiting[BLOCK_IDS:]
        self._stream.write(packed)
        self._offsets.append(self._offsets[-1] + len(packed))
        self._checksums.append(zlib.crc32(packed))


class ShardReader:
    """Random-access reader for an open shard. Fetches and verifies only the blocks a read needs."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        index_end = max(0, file.size() - FOOTER.size)
        footer = file.read_at(FOOTER.size, index_end)
        if len(footer) < FOOTER.size or not footer.endswith(MAGIC):
            raise ValueError("The file is not a finished token shard")
        self.width, self._block_ids, n_blocks, n_docs, n_doc_ids, _ = FOOTER.unpack(
            footer
        )
        bounds = np.cumsum([n_blocks + 1, n_blocks, n_doc_ids, n_docs + 1])
        index_size = int(bounds[-1]) * INDEX_TYPE.itemsize
        index = np.frombuffer(
            file.read_at(index_size, index_end - index_size), INDEX_TYPE
        )
        self._offsets, self._checksums, self._named, self.starts = np.split(
            index, bounds[:-1]
        )
        null_doc_ids = pa.nulls(n_docs - n_doc_ids, pa.int64())
        self.doc_ids = pa.concat_arrays([null_doc_ids, pa.array(self._named)])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in the index range [`start`, `stop`)."""
        if not 0 <= start <= stop <= self.starts[-1]:
            raise IndexError(f"The shard has no ids from {start} up to {stop}")
        chunks = [np.empty(0, ID_TYPE)]
        for offset in range(start - start % self._block_ids, stop, self._block_ids):
            bounds = max(start - offset, 0), min(stop - offset, self._block_ids)
            chunks.append(
                unpack_bits(self._block(offset // self._block_ids), self.width, *bounds)
            )
        return np.concatenate(chunks)

    def document(self, doc_id: int) -> np.ndarray:
        """Read the token ids of the first document matching `doc_id`."""
        index = np.searchsorted(self._named, doc_id)
        if index == len(self._named) or self._named[index] != doc_id:
            raise KeyError(doc_id)
        index += self.doc_ids.null_count
        return self.ids(self.starts[index], self.starts[index + 1])

    def _block(self, block_index: int) -> bytes:
        start, stop = self._offsets[block_index : block_index + 2]
        packed = self._file.read_at(stop - start, start)
        if zlib.crc32(packed) != self._checksums[block_index]:
            raise ValueError(f"Block {block_index} of the token shard is damaged")
        return packed
