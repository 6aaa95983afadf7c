"""Find approximate matches of item passages in texts, by q-gram filtering and banded alignment.

By the q-gram lemma, a copy of an n-character passage with k edits retains n + 1 - q(k + 1) of its
q-grams, on at most k + 1 adjacent diagonals. Only diagonal bands with that many hits need to be
verified, so the filter is lossless (Rasmussen, Stoye and Myers, 2006). Each run of such hits seeds
a local alignment, extended in both directions as far as each edit count allows (Ukkonen, 1985).

Items and texts are lowercased, and each run of non-alphanumeric characters becomes a single space.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hireloom.llm.arrays import (
    iter_chunk_bounds,
    counts_to_offsets,
    counts_to_row_indices,
    concat_ranges,
    reduce_rows,
)

SPACE = ord(" ")
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
MAX_TABLE_BITS = 24
HITS_AT_ONCE = 2**18
SEEDS_AT_ONCE = 2**11
CODES_PER_BATCH = 2**18


class NormalizedTexts(NamedTuple):
    """Normalized code points, with each text's offset and each code point's original position."""

    codes: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray
    original_offsets: np.ndarray


class Matches(NamedTuple):
    """Matches of an `item` in a `text`, with `edits` edits, over code points [`start`, `end`)."""

    text: np.ndarray
    item: np.ndarray
    edits: np.ndarray
    start: np.ndarray
    end: np.ndarray


def normalize_texts(texts: pa.Array) -> NormalizedTexts:
    """Normalize texts for matching. Every word, including the last, is followed by one space."""
    joined = " ".join([*pc.utf8_lower(texts).to_pylist(), ""])
    codes = _build_normalization_table().take(
        np.frombuffer(joined.encode("utf-32-le"), "<u4")
    )
    in_word = codes != SPACE
    origins = np.flatnonzero(in_word | np.roll(in_word, 1))
    original_offsets = counts_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
    return NormalizedTexts(
        codes[origins],
        origins.searchsorted(original_offsets),
        origins,
        original_offsets,
    )


class PassageIndex:
    """A q-gram index over normalized items, each of which must be at least 2q characters long.

    A passage is any substring of an item with at least `passage_chars` characters. If the item is
    shorter, or `passage_chars` is not set, the whole item is the only passage. A passage allows
    `error_rate` edits per character, capped so that at least q + 1 q-grams always remain intact.
    """

    def __init__(
        self,
        items: Sequence[np.ndarray],
        q: int,
        error_rate: float,
        passage_chars: int | None = None,
    ):
        self._q, self._error_rate = q, error_rate
        self._lengths = lengths = np.array(list(map(len, items)))
        self._shortest = np.minimum(lengths, passage_chars or lengths)
        sizes = np.arange(lengths.max() + 1)
        uncapped_budgets = (sizes * error_rate + 1e-9).astype(int)
        # From this length up, the edit budget depends only on the error rate, so a passage twice
        # as long can match only if one of its halves does.
        half_lengths = np.maximum(
            self._shortest, sizes[self._budget(sizes) < uncapped_budgets].max() + 1
        )
        max_lengths = np.minimum(lengths, 2 * half_lengths - 1)
        self.budgets = self._budget(max_lengths)
        n_sizes = max_lengths - self._shortest + 1
        sizes = concat_ranges(self._shortest, n_sizes)
        self._needed = reduce_rows(
            sizes + 1 - q * (self._budget(sizes) + 1), n_sizes, np.minimum
        )
        # Bands are two strides wide and start at every stride, so any alignment fits in one band.
        self._stride = int(self.budgets.max()) + 1
        self._reach = int(max_lengths.max()) + 2 * self._stride
        self._codes = np.concatenate(items)
        self._starts = counts_to_offsets(lengths)[:-1]

        n_grams = lengths - q + 1
        self._bits = min(MAX_TABLE_BITS, int(n_grams.sum()).bit_length() + 4)
        slots = self._slots(self._codes)[concat_ranges(self._starts, n_grams)]
        order = np.argsort(slots, kind="stable")
        self._item = counts_to_row_indices(n_grams)[order].astype(np.int32)
        self._place = concat_ranges(0, n_grams)[order].astype(np.int32)
        self._first = np.zeros(2**self._bits + 1, np.int32)
        np.add.at(self._first, slots + 1, np.int32(1))
        self._used = self._first[1:] > 0
        self._first.cumsum(out=self._first)

    def search(self, texts: pa.Array) -> Matches:
        """Return matching passages, ordered by text, item and position within the item.

        Passages that overlap within an item are reduced to one match, preferring the fewest edits,
        then the longest, then the earliest.
        """
        normalized = normalize_texts(texts)
        matches = [np.empty((len(Matches._fields) + 2, 0), np.int64)]
        for seeds in _rebatch(self._seeds(normalized), SEEDS_AT_ONCE):
            matches.append(self._align(normalized, *seeds.T))
        matches = np.hstack(matches)
        text, item, edits, start, end, index_start, index_end = matches[
            :, np.lexsort(matches[[5, 0]])
        ]
        text_shift = text * len(self._codes)
        prev_max_end = np.maximum.accumulate(np.append(0, text_shift + index_end))[:-1]
        group = np.cumsum(text_shift + index_start >= prev_max_end)
        order = np.lexsort((end, start, index_start - index_end, edits, group))
        best = order[np.diff(group, prepend=0) > 0]
        return Matches(text[best], item[best], edits[best], start[best], end[best])

    def _budget(self, lengths: np.ndarray) -> np.ndarray:
        return np.minimum(
            (lengths * self._error_rate + 1e-9).astype(int), lengths // self._q - 2
        )

    def _seeds(self, normalized: NormalizedTexts) -> Iterator[np.ndarray]:
        """Yield the start of each run of hits in bands that meet the hit threshold.

        Each row is (text, position in the normalized codes, item, position within the item).
        """
        slots = self._slots(normalized.codes)
        n_items = len(self._lengths)
        positions = np.flatnonzero(self._used.take(slots))
        slots = slots[positions].astype(np.intp)
        slot_starts = self._first[slots]
        counts = self._first[slots + 1] - slot_starts
        # Offset each text's diagonals so that no band contains hits from two texts.
        text_indices = counts_to_row_indices(
            np.diff(positions.searchsorted(normalized.offsets))
        )
        shifted = positions + (text_indices + 1) * (
            int(self._lengths.max()) + 2 * self._stride
        )
        for start, stop in iter_chunk_bounds(counts, HITS_AT_ONCE):
            window = slice(start, shifted.searchsorted(shifted[stop - 1] + self._reach))
            entries = concat_ranges(slot_starts[window], counts[window])
            diagonals = (
                np.repeat(shifted[window], counts[window]) - self._place[entries]
            )
            bin_keys = diagonals // self._stride * n_items + self._item[entries]
            hits = np.sort(np.concatenate((bin_keys, bin_keys - n_items)))
            bands = np.unique(hits[self._q :][hits[self._q :] == hits[: -self._q]])
            hit_counts = hits.searchsorted(bands, "right") - hits.searchsorted(bands)
            bands = bands[hit_counts >= self._needed[bands % n_items]]
            if not len(bands):
                continue
            band_bins = np.union1d(bands, bands + n_items)
            selected = np.flatnonzero(
                band_bins.take(band_bins.searchsorted(bin_keys), mode="clip")
                == bin_keys
            )
            gram_idx = start + counts[window].cumsum().searchsorted(selected, "right")
            text = text_indices[gram_idx]
            text_pos = positions[gram_idx]
            entries = entries[selected]
            item = self._item[entries]
            item_pos = self._place[entries]
            is_run_start = (
                (gram_idx == start)
                | (text_pos == normalized.offsets[text])
                | (item_pos == 0)
            )
            is_run_start |= (
                normalized.codes[text_pos - 1]
                != self._codes[self._starts[item] + item_pos - 1]
            )
            yield np.column_stack((text, text_pos, item, item_pos))[is_run_start]

    def _align(
        self,
        normalized: NormalizedTexts,
        text: np.ndarray,
        place: np.ndarray,
        item: np.ndarray,
        item_pos: np.ndarray,
    ) -> np.ndarray:
        """Return each seed's best match: the `Matches` fields, then its bounds in the index."""
        text_start = normalized.offsets[text]
        text_end = normalized.offsets[text + 1]
        index_pos = self._starts[item] + item_pos
        item_remaining = self._lengths[item] - item_pos
        item_left, text_left = self._extend(
            normalized.codes, place - 1, place - text_start, index_pos - 1, item_pos, -1
        )
        item_right, text_right = self._extend(
            normalized.codes, place, text_end - place, index_pos, item_remaining, 1
        )

        # For each edit count, try every split between the left and right extensions.
        splits = [
            item_left[: edits + 1] + item_right[edits::-1]
            for edits in range(self._stride)
        ]
        lengths = np.stack([split.max(axis=0) for split in splits])
        max_edits = np.minimum(self._budget(lengths), self.budgets[item])
        is_valid = (lengths >= self._shortest[item]) & (
            np.arange(self._stride)[:, None] <= max_edits
        )
        seed = np.flatnonzero(is_valid.any(axis=0) & (item_right[0] >= self._q))
        edits = is_valid.argmax(axis=0)[seed]
        left_edits = np.stack([split.argmax(axis=0) for split in splits])[edits, seed]
        left_idx = (left_edits, seed)
        right_idx = (edits - left_edits, seed)

        bounds = place[seed] + np.stack(
            (-text_left[left_idx], text_right[right_idx] - 1)
        )
        bounds = bounds.clip(text_start[seed], text_end[seed] - 1)
        bounds += (normalized.codes[bounds] == SPACE) * np.array([[1], [-1]])
        first, last = (
            normalized.origins[bounds] - normalized.original_offsets[text[seed]]
        )
        index_start = index_pos[seed] - item_left[left_idx]
        index_end = index_pos[seed] + item_right[right_idx]
        return np.stack(
            (text[seed], item[seed], edits, first, last + 1, index_start, index_end)
        )

    def _extend(
        self,
        codes: np.ndarray,
        place: np.ndarray,
        text_remaining: np.ndarray,
        index_pos: np.ndarray,
        item_remaining: np.ndarray,
        direction: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return item and text lengths of the longest one-way extension per edit count and seed."""
        item_lengths, text_lengths = [], []
        # Furthest row reached on each diagonal. Each extra edit widens the band by one per side.
        rows = np.zeros((1, len(place)), np.int64)
        for edits in range(self._stride):
            text_consumed = rows + np.arange(-edits, edits + 1)[:, None]
            max_lengths = np.minimum(
                item_remaining - rows, text_remaining - text_consumed
            )
            item_cursor = index_pos + direction * rows
            text_cursor = place + direction * text_consumed
            rows += _match_lengths(
                self._codes, item_cursor, codes, text_cursor, max_lengths, direction
            )
            item_lengths.append(rows.max(axis=0))
            text_lengths.append(item_lengths[-1] + rows.argmax(axis=0) - edits)
            next_rows = np.zeros((len(rows) + 2, len(place)), np.int64)
            next_rows[2:] = rows
            for substituted_or_deleted in (next_rows[1:-1], next_rows[:-2]):
                np.maximum(substituted_or_deleted, rows + 1, out=substituted_or_deleted)
            rows = np.minimum(next_rows, item_remaining)
        return np.stack(item_lengths), np.stack(text_lengths)

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        """Hash the q-gram at each position to a table slot. Collisions only add candidate hits."""
        hashes = np.zeros(max(0, len(codes) - self._q + 1), np.uint32)
        for offset in range(self._q):
            hashes += codes[offset : offset + len(hashes)]
            hashes *= HASH_MULTIPLIER
        return hashes >> np.uint32(32 - self._bits)


def _match_lengths(
    codes: np.ndarray,
    positions: np.ndarray,
    other_codes: np.ndarray,
    other_positions: np.ndarray,
    max_lengths: np.ndarray,
    direction: int,
) -> np.ndarray:
    """Count consecutive matching codes from each pair of positions, up to `max_lengths`."""
    equal = codes.take(positions, mode="clip") == other_codes.take(
        other_positions, mode="clip"
    )
    counts = (equal & (max_lengths > 0)).astype(np.int64).ravel()
    active, width = np.flatnonzero(counts), 1
    while len(active):
        width = max(1, min(4 * width, CODES_PER_BATCH // len(active)))
        offsets = counts[active] + np.arange(width)[:, None]
        window = codes.take(positions.take(active) + direction * offsets, mode="clip")
        other_window = other_codes.take(
            other_positions.take(active) + direction * offsets, mode="clip"
        )
        equal = (window == other_window) & (offsets < max_lengths.take(active))
        all_equal = equal.all(axis=0)
        counts[active] += np.where(all_equal, width, equal.argmin(axis=0))
        active = active[all_equal]
    return counts.reshape(max_lengths.shape)


def _rebatch(batches: Iterator[np.ndarray], size: int) -> Iterator[np.ndarray]:
    buffer = np.empty((0, 4), np.int64)
    for batch in batches:
        buffer = np.concatenate((buffer, batch))
        while len(buffer) >= size:
            yield buffer[:size]
            buffer = buffer[size:]
    if len(buffer):
        yield buffer


@cache
def _build_normalization_table() -> np.ndarray:
    """Build a lookup table that keeps alphanumeric code points and maps all others to a space."""
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(np.char.isalnum(codes.view("U1")), codes, np.uint32(SPACE))
