"""Weighted word shingles and exact Jaccard similarity clustering for a bounded number of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.arrays import (
    Words,
    to_utf8_bytes,
    hash_spans,
    hash_windows,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    span_sums,
)

# Maximum number of cells in one block of the text-by-shingle matrix.
MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class Shingles:
    """Flat arrays of each text's distinct shingle ``hashes`` and integer ``weights``, with the count per text."""

    hashes: np.ndarray
    weights: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, width: int, max_weight: int | None = None
    ) -> "Shingles":
        """Build shingles of ``width`` lowercased words, weighted by frequency in the text, capped at ``max_weight``.

        A text with fewer than ``width`` words, including an empty text, is padded to a single shingle.
        """
        words = Words.of(texts)
        padded_lengths = np.maximum(words.per_text, width)
        word_hashes = hash_spans(*to_utf8_bytes(pc.utf8_lower(words.vocabulary)))
        tokens = np.zeros(padded_lengths.sum(), np.uint64)
        tokens[
            concat_ranges(lengths_to_offsets(padded_lengths)[:-1], words.per_text)
        ] = word_hashes[words.codes]
        hashes, _ = hash_windows(
            tokens, np.repeat(np.arange(len(texts)), padded_lengths), width
        )

        window_counts = padded_lengths - width + 1
        offsets = lengths_to_offsets(window_counts)[:-1]
        for text_hashes in np.split(hashes, offsets[1:]):
            text_hashes.sort()
        is_run_start = run_starts(hashes)
        is_run_start[offsets] = True
        counts = np.diff(np.flatnonzero(is_run_start), append=len(hashes))
        return cls(
            hashes[is_run_start],
            counts.clip(max=max_weight),
            span_sums(is_run_start, window_counts),
        )

    @property
    def totals(self) -> np.ndarray:
        """The total shingle weight of each text."""
        return span_sums(self.weights, self.per_text)

    def between(self, start: int, end: int) -> "Shingles":
        """Return the shingles of the texts in the index range ``[start, end)``."""
        span = slice(self.per_text[:start].sum(), self.per_text[:end].sum())
        return Shingles(self.hashes[span], self.weights[span], self.per_text[start:end])


def cluster_by_similarity(shingles: Shingles, threshold: float) -> np.ndarray:
    """Label each text with the smallest index in its connected component.

    Two texts share an edge if their weighted Jaccard similarity is at least ``threshold``.
    """
    totals = shingles.totals
    intersections = _intersection_weights(shingles)
    adjacency = intersections / (totals[:, None] + totals - intersections) >= threshold
    np.fill_diagonal(adjacency, False)
    cluster_ids = np.arange(len(totals))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        root = unvisited.argmax()
        frontier = np.array([root])
        while len(frontier):
            cluster_ids[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return cluster_ids


def _intersection_weights(shingles: Shingles) -> np.ndarray:
    """Return the weighted intersection (sum of minimum shingle weights) for each pair of distinct texts.

    A shingle of weight n is expanded into n binary features. Features that occur in more than one text form the
    columns of an incidence matrix, which is multiplied by its transpose.
    """
    num_texts = len(shingles.per_text)
    features = np.repeat(shingles.hashes, shingles.weights) + concat_ranges(
        0, shingles.weights
    ).view(np.uint64)
    order = np.argsort(features)
    is_run_start = run_starts(features[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    rows = np.repeat(np.arange(num_texts), shingles.totals)[order][is_shared]
    columns = np.cumsum(is_run_start[is_shared]) - 1

    intersections = np.zeros((num_texts, num_texts))
    num_columns = columns.max(initial=-1) + 1
    block_size = MAX_MATRIX_CELLS // num_texts
    for start in range(0, num_columns, block_size):
        block = slice(*np.searchsorted(columns, [start, start + block_size]))
        matrix = np.zeros((num_texts, min(block_size, num_columns - start)), np.float32)
        matrix[rows[block], columns[block] - start] = 1
        intersections += matrix @ matrix.T
    return intersections
