"""Task-local shingling and an exact Jaccard similarity join between two tiles of shingle sets."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from closebook.llm.batches import (
    sizes_to_offsets,
    is_run_start,
    concat_ranges,
    split_words,
    hash_strings,
    window_hashes,
)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    ASCII letters are lowercased first. A text with fewer than ``width`` words yields one shingle,
    and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = hash_strings(words.vocabulary)[words.codes]
    shingle_hashes = window_hashes(word_hashes, width)

    def get_shingles(start: int, count: int) -> np.ndarray:
        if count < width:
            return window_hashes(word_hashes[start : start + count], count)
        sorted_hashes = np.sort(shingle_hashes[start : start + count - width + 1])
        return sorted_hashes[is_run_start(sorted_hashes)]

    return list(
        map(
            get_shingles, sizes_to_offsets(words.counts).tolist(), words.counts.tolist()
        )
    )


class InvertedIndex(NamedTuple):
    """Maps each shingle to the sets that contain it."""

    shingles: np.ndarray
    holders: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, sets: list[np.ndarray]) -> "InvertedIndex":
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        shingles = np.concatenate(sets)
        order = np.argsort(shingles)
        return cls(
            shingles[order], np.repeat(np.arange(len(sets)), sizes)[order], sizes
        )

    def overlaps(self, shingles: np.ndarray) -> np.ndarray:
        """Return the size of each indexed set's intersection with ``shingles``."""
        starts = np.searchsorted(self.shingles, shingles)
        lengths = np.searchsorted(self.shingles, shingles, side="right") - starts
        return np.bincount(
            self.holders[concat_ranges(starts, lengths)], minlength=len(self.sizes)
        )


def find_similar_sets(
    probes: list[np.ndarray], indexed_sets: list[np.ndarray], threshold_pct: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe's index and the indices of sets with Jaccard similarity >= ``threshold_pct``.

    Probes are sorted by their smallest shingles, which makes highly similar sets adjacent. Overlap
    counts can then be updated incrementally from the previous probe, reading only the posting lists
    of the shingles that differ.
    """
    index = InvertedIndex.of(indexed_sets)
    prev_probe = probes[0][:0]
    overlaps = np.zeros(len(indexed_sets), np.int64)
    for probe_idx in sorted(
        range(len(probes)), key=lambda idx: probes[idx][:32].tolist()
    ):
        probe = probes[probe_idx]
        added = _sorted_difference(probe, prev_probe)
        removed = _sorted_difference(prev_probe, probe)
        if len(added) + len(removed) < len(probe):
            overlaps = overlaps + index.overlaps(added) - index.overlaps(removed)
        else:
            overlaps = index.overlaps(probe)
        prev_probe = probe
        union_sizes = len(probe) + index.sizes - overlaps
        yield probe_idx, np.flatnonzero(100 * overlaps >= threshold_pct * union_sizes)


def majority_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Return the sorted shingles that occur in more than half of the sets."""
    shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
    return shingles[2 * counts > len(sets)]


def is_near_centre(
    shingles: np.ndarray, centre: np.ndarray, threshold_pct: int
) -> bool:
    """Check if a set is close enough to the centre that any two such sets meet the threshold.

    Their intersection is at least the centre minus the shingles missing from either, and their union
    is at most the centre plus the extra shingles in either. Each set may therefore use half of the
    slack allowed by the Jaccard threshold.
    """
    num_extra = len(_sorted_difference(shingles, centre))
    num_missing = len(centre) - (len(shingles) - num_extra)
    return 2 * (100 * num_missing + threshold_pct * num_extra) <= (
        100 - threshold_pct
    ) * len(centre)


def _sorted_difference(shingles: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the set difference ``shingles - other`` of two sorted arrays."""
    if not len(other):
        return shingles
    return shingles[
        other.take(np.searchsorted(other, shingles), mode="clip") != shingles
    ]
