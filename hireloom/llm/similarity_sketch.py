"""Shingling, fast similarity sketching, and exact comparison of a bounded number of sets.

The sketch follows Dahlgaard, Knudsen and Thorup (2017). As with MinHash, two sketches agree in each
coordinate with probability equal to the sets' Jaccard similarity, with the same concentration
bounds. However, sketching n shingles into t coordinates takes O(n + t log t) hashes, not O(n * t).
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hireloom.llm.arrays import (
    mix64,
    counts_to_offsets,
    counts_to_row_indices,
    concat_ranges,
    reduce_rows,
)
from hireloom.llm.words import hash_strings, split_words

EMPTY = np.iinfo(np.uint64).max
# Each value is the round index followed by this many hash bits, so earlier rounds are always lower.
VALUE_BITS = np.uint64(48)
MATRIX_CELLS = 2**21


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, and the shingle count per text.

    A shingle is `width` consecutive words, with ASCII letters lowercased. A shorter text produces
    one shingle, and a text with no words produces none.
    """
    vocab, codes, n_words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that shingles do not cross document boundaries.
    starts = counts_to_offsets(n_words + width)
    word_hashes = np.zeros(starts[-1] + width, np.uint64)
    word_hashes[concat_ranges(starts[:-1], n_words)] = hash_strings(vocab)[codes]
    hashes = word_hashes[: starts[-1]]
    for shift in range(1, width):
        hashes = mix64(hashes) ^ word_hashes[shift : starts[-1] + shift]

    counts = np.maximum(n_words - width + 1, n_words > 0)
    shingles = hashes[concat_ranges(starts[:-1], counts)]
    offsets = counts_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = shingles != np.roll(shingles, 1)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], reduce_rows(is_first, counts)


def sketch_sets(shingles: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Compute a sketch of `size` coordinates per set. An empty set's coordinates are all `EMPTY`.

    In each of the first `size` rounds, shingles are hashed into bins and each bin keeps its minimum
    value. Round `size + j` assigns all shingles to bin j, so no bin stays empty. A set is excluded
    from later rounds once all its bins are filled.
    """
    sketches = np.full((len(counts), size), EMPTY)
    active_rows = np.flatnonzero(counts)
    counts = counts[counts > 0]
    for i, seed in enumerate(mix64(np.arange(2 * size, dtype=np.uint64))):
        if not len(active_rows):
            break
        hashes = mix64(shingles ^ seed)
        bins = (hashes.astype(np.uint16).astype(np.intp) * size) >> 16
        flat_indices = np.repeat(active_rows * size, counts) + (
            bins if i < size else i - size
        )
        values = (hashes >> (np.uint64(64) - VALUE_BITS)) | (np.uint64(i) << VALUE_BITS)
        np.minimum.at(sketches.reshape(-1), flat_indices, values)
        has_empty_bins = sketches[active_rows].max(axis=1) == EMPTY
        shingles = shingles[np.repeat(has_empty_bins, counts)]
        active_rows = active_rows[has_empty_bins]
        counts = counts[has_empty_bins]
    return sketches


def band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Return a signed 64-bit LSH key per sketch and band, seeded so bands do not share keys."""
    keys = mix64(np.arange(n_bands, dtype=np.uint64))
    for coordinates in np.split(sketches, sketches.shape[1] // n_bands, axis=1):
        keys = mix64(keys ^ coordinates)
    return keys.view(np.int64)


def cluster_similar_sets(
    differences: pa.ListArray, sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Label each set with the lowest index in its connected component.

    Two sets are connected if their Jaccard similarity is at least `threshold`. Each set is given
    by its size and its symmetric difference from a shared, possibly empty, reference set. This
    encoding preserves the symmetric difference between any two sets.
    """
    counts = differences.value_lengths().to_numpy().astype(np.int64)
    codes = differences.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    mask = is_shared[codes]
    rows = counts_to_row_indices(counts)[mask]
    columns = (np.cumsum(is_shared) - 1)[codes[mask]]

    intersections = np.diag(counts)
    n_shared = int(is_shared.sum())
    block_size = MATRIX_CELLS // len(counts)
    for start in range(0, n_shared, block_size):
        in_block = (columns >= start) & (columns < start + block_size)
        incidence = np.zeros(
            (len(counts), min(block_size, n_shared - start)), np.float32
        )
        incidence[rows[in_block], columns[in_block] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    size_sum = sizes[:, None] + sizes
    sym_diff = counts[:, None] + counts - 2 * intersections
    adjacency = (size_sum - sym_diff) * threshold.denominator >= (
        size_sum + sym_diff
    ) * threshold.numerator

    labels = np.arange(len(counts))
    while True:
        min_labels = np.where(adjacency, labels, len(counts)).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]
