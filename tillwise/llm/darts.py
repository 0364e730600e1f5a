"""DartMinHash signatures of weighted sets (Christiani, 2020).

Each element has a plane with a weight axis and a rank axis. Hashing generates points ("darts") at the same uniform
rate on every plane, and a dart hits a set if it falls within the set's weight for that element. Each dart maps to one
signature coordinate, which stores the minimum rank among the hits. The probability that two sets match in a
coordinate equals their weighted Jaccard similarity.

Planes are divided into unit regions with a Poisson(1) number of darts each, and only the lowest-rank regions are
scanned. A signature of k coordinates thus costs about k ln k plus the set's weight, versus k times its size for MinHash.
"""

import math

import numpy as np

from tillwise.llm.arrays import GOLDEN_RATIO_64, mix64, concat_ranges, span_sums

EMPTY = np.iinfo(np.uint64).max

# A dart's rank (arrival time) is its region's row followed by this many random bits, which also act as its fingerprint.
_TIME_BITS = 44
_COORDINATE_BITS = 64 - _TIME_BITS

# Lookup table for the number of darts in a region, indexed by 16 bits of the region's hash.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)


def compute_dart_signatures(
    elements: np.ndarray, weights: np.ndarray, set_sizes: np.ndarray, length: int
) -> np.ndarray:
    """Compute one signature of ``length`` coordinates per set. Empty sets get an all-``EMPTY`` signature.

    ``elements`` holds the concatenated sets as 64-bit hashes, which must be distinct within each set.
    ``weights`` must be positive, and should be scaled so that the smallest are close to 1.
    """
    signatures = np.full((len(set_sizes), length), EMPTY)
    set_ids = np.repeat(np.arange(len(set_sizes)), set_sizes)

    # An element's weight covers whole columns of regions, plus a partial column for any fractional remainder.
    column_counts = np.ceil(weights).astype(np.intp)
    element_idx = np.repeat(np.arange(len(elements)), column_counts)
    column_idx = concat_ranges(0, column_counts)
    column_hashes = mix64(
        elements[element_idx] + column_idx.view(np.uint64) * GOLDEN_RATIO_64
    )
    coverage = weights[element_idx] - column_idx
    set_ids = set_ids[element_idx]

    # After this many rows, about a third of the sets still have an empty coordinate. They continue in smaller steps.
    row_counts = np.ceil(
        length * (math.log(length) + 1) / np.maximum(span_sums(weights, set_sizes), 1)
    ).astype(np.intp)
    start_rows = np.zeros_like(row_counts)
    while len(column_hashes):
        _throw_darts(
            signatures,
            column_hashes,
            coverage,
            set_ids,
            start_rows[set_ids],
            row_counts[set_ids],
        )
        start_rows = start_rows + row_counts
        row_counts = (row_counts + 1) // 2
        incomplete = (signatures == EMPTY).any(axis=1)[set_ids]
        column_hashes = column_hashes[incomplete]
        coverage = coverage[incomplete]
        set_ids = set_ids[incomplete]
    return signatures


def compute_band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Split each signature into ``bands`` equal LSH bands and hash each band to a signed 64-bit key."""
    hashes = mix64(
        signatures + np.arange(signatures.shape[1], dtype=np.uint64) * GOLDEN_RATIO_64
    )
    return hashes.reshape(len(signatures), bands, -1).sum(axis=2).view(np.int64)


def _throw_darts(
    signatures: np.ndarray,
    column_hashes: np.ndarray,
    coverage: np.ndarray,
    set_ids: np.ndarray,
    start_rows: np.ndarray,
    row_counts: np.ndarray,
) -> None:
    """Update ``signatures`` in place with the minimum dart ranks from ``row_counts`` regions of each column.

    Each iteration generates one dart from every region that has any left.
    """
    cols = np.repeat(np.arange(len(column_hashes)), row_counts)
    rows = concat_ranges(start_rows, row_counts).view(np.uint64)
    seeds = mix64(column_hashes[cols] + rows * GOLDEN_RATIO_64)
    remaining_darts = _POISSON_LOOKUP.take((seeds >> 48).view(np.int64))
    all_covered = coverage.min() >= 1
    while len(active := np.flatnonzero(remaining_darts > 0)):
        cols = cols[active]
        rows = rows[active]
        seeds = mix64(seeds[active])
        remaining_darts = remaining_darts[active] - 1
        ranks = rows << _TIME_BITS | seeds >> _COORDINATE_BITS
        if not all_covered:
            ranks[mix64(~seeds) / 2.0**64 >= coverage[cols]] = EMPTY
        coordinates = (
            seeds.view(np.int64) & (1 << _COORDINATE_BITS) - 1
        ) * signatures.shape[1] >> _COORDINATE_BITS
        np.minimum.at(
            signatures.ravel(), set_ids[cols] * signatures.shape[1] + coordinates, ranks
        )
