"""Cache tokenization results so each distinct word is tokenized once rather than at every occurrence."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.arrays import iter_slices

# Each lookup scans the whole cache, so batch the words from this much text to amortize the cost.
SLICE_BYTES = 1 << 22
MAX_CACHE_BYTES = 48 << 20


class WordCache:
    """Cache of per-word ``compute`` results, stored in Arrow arrays of at most ``max_bytes``.

    When full, it evicts the most recently added half, since frequent words tend to be seen early.
    """

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], max_bytes: int = MAX_CACHE_BYTES
    ):
        self.compute, self.max_bytes = compute, max_bytes
        self.words = pa.array([], pa.string())
        self.values = compute([])

    def look_up(self, vocabulary: pa.Array) -> pa.Array:
        """Return the value for each word, computing any cache misses. The words must be distinct."""
        vocabulary = vocabulary.cast(pa.string())
        matches = pc.index_in(self.words, vocabulary)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()

        new_words = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))
        new_values = [
            self.compute(batch.to_pylist())
            for batch in iter_slices(new_words, SLICE_BYTES)
        ]
        self.words = pa.concat_arrays([self.words, new_words])
        self.values = pa.concat_arrays([self.values, *new_values])

        result = self.values.take(cache_indices)
        while self.words.nbytes + self.values.nbytes > self.max_bytes and len(
            self.words
        ):
            self.words, self.values = (
                self.words[: len(self.words) // 2],
                self.values[: len(self.words) // 2],
            )
        return result
