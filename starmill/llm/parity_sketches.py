"""Shingle sets and their parity sketches.

Each shingle toggles the sketch bit selected by its hash. Shingles shared by two sets cancel out, so
the Hamming distance between their sketches is a lower bound on their symmetric difference size.

The full sketch has one bit per 64-bit hash value and is never materialized. It is split into
*parts*: equal-width bit ranges, each represented by the XOR of its set bit positions. Folding it
down to a few bits per shingle gives another parity sketch, small enough to compare by popcount.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from starmill.llm.batches import (
    hash_strings,
    get_string_buffers,
    run_starts,
    scramble,
    split_words,
)

# With fewer than 2 ** 6 parts, small sets would often need empty parts as join keys.
_MIN_PART_BITS = 6

_FOLDED_BITS_PER_SHINGLE = 8


@dataclass(frozen=True)
class Sets:
    """Sets of 64-bit hashes, stored as each set's sorted ``values`` concatenated, plus ``sizes``."""

    values: np.ndarray
    sizes: np.ndarray

    @classmethod
    def unpack(cls, packed: pa.Array) -> "Sets":
        data, offsets = get_string_buffers(packed)
        return cls(data.view(np.uint64), np.diff(offsets) // 8)

    def pack(self) -> list[bytes]:
        return [hashes.tobytes() for hashes in self.split()]

    def split(self) -> list[np.ndarray]:
        return np.split(self.values, np.cumsum(self.sizes)[:-1])

    def owners(self) -> np.ndarray:
        """Return the index of the set that each value belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def fingerprints(self, seed: int) -> np.ndarray:
        """Return a 64-bit hash of each set."""
        prefix_sums = np.r_[np.uint64(0), np.cumsum(scramble(self.values + seed))]
        return np.diff(prefix_sums[np.r_[0, np.cumsum(self.sizes)]]).view(np.int64)


def shingle_sets(texts: pa.Array, shingle_size: int) -> Sets:
    """Hash each text's distinct word shingles. A text shorter than a shingle yields just one."""
    words = split_words(texts)
    # Zero-pad each text so that a short text still produces one full shingle.
    padded = np.zeros(len(words.codes) + len(texts) * shingle_size, np.uint64)
    word_positions = np.arange(len(words.codes)) + words.rows * shingle_size
    padded[word_positions] = hash_strings(words.spellings)[words.codes] | 1
    num_windows = len(padded) - shingle_size + 1
    hashes = padded[:num_windows]
    for offset in range(1, shingle_size):
        hashes = (hashes ^ hashes >> 29) * 0x9E3779B97F4A7C15 + padded[
            offset : offset + num_windows
        ]
    is_word = padded != 0
    is_shingle = is_word[:num_windows] & (
        is_word[shingle_size - 1 :] | ~np.r_[False, is_word[: num_windows - 1]]
    )
    sizes = np.where(
        words.per_text > 0, np.maximum(words.per_text - shingle_size + 1, 1), 0
    )

    values = scramble(hashes[is_shingle])
    bounds = np.r_[0, np.cumsum(sizes)]
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    is_first = np.r_[True, values[1:] != values[:-1]][: len(values)]
    is_first[bounds[:-1][sizes > 0]] = True
    return Sets(values[is_first], np.diff(np.r_[0, np.cumsum(is_first)][bounds]))


@dataclass(frozen=True)
class SketchParts:
    """Parallel arrays holding each part's set index, position in the sketch and join key."""

    owners: np.ndarray
    positions: np.ndarray
    keys: np.ndarray


@dataclass(frozen=True)
class SizeBands:
    """Size bands for a similarity join at a Jaccard ``threshold``.

    Band ``b`` holds the sets of up to ``2 ** b`` values that fit no lower band. A pair is joined in
    the band of its larger set, so each set is sketched for its own band (``band_offset`` 0) and, if
    a matching set could be that large, for the next one (``band_offset`` 1).
    """

    threshold: Fraction

    def largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * self.threshold.denominator // self.threshold.numerator

    def max_difference(
        self, left_size: np.ndarray, right_size: np.ndarray
    ) -> np.ndarray:
        """Return the largest symmetric difference at which sets of these sizes still match."""
        ratio = (1 - self.threshold) / (1 + self.threshold)
        return (left_size + right_size) * ratio.numerator // ratio.denominator

    def of(self, sizes: np.ndarray, band_offset: int) -> np.ndarray:
        """Return each set's band at ``band_offset``, or -1 if it is not sketched there."""
        band = _ceil_log2(sizes) + band_offset
        return np.where(
            (sizes > 0) & (band <= _ceil_log2(self.largest_partner(sizes))), band, -1
        )

    def allowances(self, sizes: np.ndarray, band_offset: int) -> np.ndarray:
        """Return how many parts of each sketch at ``band_offset`` can differ from a match's."""
        band_max_size = 1 << _ceil_log2(sizes) + band_offset
        return self.max_difference(
            sizes, np.minimum(band_max_size, self.largest_partner(sizes))
        )

    def filled_parts(self, sets: Sets, band_offset: int) -> SketchParts:
        """Return the non-empty parts, which have at least one bit set."""
        bands = self.of(sets.sizes, band_offset)
        values = sets.values[np.repeat(bands >= 0, sets.sizes)]
        sizes = np.where(bands >= 0, sets.sizes, 0)
        set_idx = Sets(values, sizes).owners()
        shifts = np.repeat((64 - self._part_bits(bands)).astype(np.uint64), sizes)
        positions = (values >> shifts).view(np.int64)
        starts = run_starts(set_idx << 40 | positions)
        set_idx = set_idx[starts]
        positions = positions[starts]
        part_xors = np.bitwise_xor.reduceat(values, starts)
        return SketchParts(
            set_idx, positions, _part_keys(bands[set_idx], positions, part_xors)
        )

    def spare_parts(
        self, sets: Sets, band_offset: int, non_empty: SketchParts
    ) -> SketchParts:
        """Return the first empty parts of the rare sketches whose non-empty parts could all differ."""
        bands = self.of(sets.sizes, band_offset)
        num_non_empty = np.bincount(non_empty.owners, minlength=len(bands))
        num_missing = np.where(
            bands >= 0, self.allowances(sets.sizes, band_offset) + 1 - num_non_empty, 0
        ).clip(0)
        positions = [np.zeros(0, np.int64)]
        for i in np.flatnonzero(num_missing):
            used_positions = non_empty.positions[non_empty.owners == i]
            empty_positions = np.setdiff1d(
                np.arange(len(used_positions) + num_missing[i]), used_positions
            )
            positions.append(empty_positions[: num_missing[i]])
        set_idx = np.repeat(np.arange(len(bands)), num_missing)
        positions = np.concatenate(positions)
        return SketchParts(
            set_idx, positions, _part_keys(bands[set_idx], positions, np.uint64(0))
        )

    def are_linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two sets pass the Hamming prefilter and the exact Jaccard threshold."""
        max_diff = self.max_difference(len(left), len(right))
        # The sketch of the concatenated values equals the XOR of the two sketches.
        xor_sketch = build_parity_sketches(
            [np.concatenate([left, right])], _FOLDED_BITS_PER_SHINGLE * len(left)
        )
        return (
            np.bitwise_count(xor_sketch).sum() <= max_diff
            and _symmetric_difference_size(left, right) <= max_diff
        )

    def link(self, sets: Sets, labels: np.ndarray) -> np.ndarray:
        """Merge the component ``labels`` of matching sets, keeping the smallest label.

        ``sets`` must be sorted by size. Pairs that already share a label are skipped, and the exact
        intersection is computed only for pairs that pass the Hamming distance prefilter.
        """
        labels = labels.copy()
        hash_sets = sets.split()
        sizes = sets.sizes
        candidate_ends = np.searchsorted(
            sizes, self.largest_partner(sizes), side="right"
        )
        for start, end in pairwise([*run_starts(_ceil_log2(sizes)), len(sizes)]):
            min_bits = _FOLDED_BITS_PER_SHINGLE * sizes[start]
            sketches = build_parity_sketches(
                hash_sets[start : candidate_ends[end - 1]], min_bits
            )
            for i in range(start, end):
                candidates = (
                    i
                    + 1
                    + np.flatnonzero(labels[i + 1 : candidate_ends[i]] != labels[i])
                )
                if not len(candidates):
                    continue
                max_diffs = self.max_difference(sizes[i], sizes[candidates])
                popcounts = np.bitwise_count(
                    sketches[candidates - start] ^ sketches[i - start]
                )
                within_bound = popcounts.sum(axis=1, dtype=np.int64) <= max_diffs
                for j, max_diff in zip(
                    candidates[within_bound], max_diffs[within_bound]
                ):
                    min_label, max_label = sorted((labels[i], labels[j]))
                    if (
                        min_label != max_label
                        and _symmetric_difference_size(hash_sets[i], hash_sets[j])
                        <= max_diff
                    ):
                        labels[labels == max_label] = min_label
        return labels

    def _part_bits(self, bands: np.ndarray) -> np.ndarray:
        """Return log2 of the part count, which is at least 1.5x the band's maximum difference."""
        max_diff_ratio = max(
            2 * (1 - self.threshold) / (1 + self.threshold), Fraction(1, 64)
        )
        return np.maximum(
            bands + math.ceil(math.log2(1.5 * max_diff_ratio)), _MIN_PART_BITS
        )


def build_parity_sketches(hash_sets: list[np.ndarray], min_bits: int) -> np.ndarray:
    """Build a parity sketch of at least ``min_bits`` bits per set, as a row of 64-bit words."""
    sets = Sets(np.concatenate(hash_sets), np.array(list(map(len, hash_sets))))
    num_words = int(min_bits) // 64 + 1
    word_idx = sets.owners() * num_words + ((sets.values >> 6) % num_words).view(
        np.int64
    )
    sketches = np.zeros(len(hash_sets) * num_words, np.uint64)
    np.bitwise_xor.at(sketches, word_idx, np.uint64(1) << (sets.values & 63))
    return sketches.reshape(len(hash_sets), num_words)


def _symmetric_difference_size(left: np.ndarray, right: np.ndarray) -> int:
    is_shared = right[np.searchsorted(right, left).clip(max=len(right) - 1)] == left
    return len(left) + len(right) - 2 * np.count_nonzero(is_shared)


def _ceil_log2(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(np.maximum(sizes - 1, 0))[1].astype(np.int64)


def _part_keys(
    bands: np.ndarray, positions: np.ndarray, part_xors: np.ndarray
) -> np.ndarray:
    return scramble(
        scramble((bands << 40 | positions).view(np.uint64)) + part_xors
    ).view(np.int64)
