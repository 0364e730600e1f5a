"""Handling many texts at once inside a task, as flat arrays."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Work arrays are some dozens of times as large as their text, so a task takes its rows in slices of this size.
SLICE_BYTES = 1 << 19
# What a row counts for beyond its length, so that a slice of tiny texts is small too.
ROW_BYTES = 1024

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def iter_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut strings, lists or structs of them into runs of about ``limit`` bytes or elements. No value is cut."""
    for start, end in iter_runs(np.cumsum(lengths_of(values) + ROW_BYTES) // limit):
        yield values[start:end]


def lengths_of(values: pa.Array) -> np.ndarray:
    """The bytes of each string, the elements of each list, or their sum over each struct. Null has none."""
    if pa.types.is_struct(values.type):
        return sum(map(lengths_of, values.flatten()))
    length = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length(values).fill_null(0).to_numpy().astype(np.int64)


def iter_runs(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """The start and end of every run of equal keys."""
    return pairwise([*np.flatnonzero(run_starts(keys)).tolist(), len(keys)])


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Whether each key differs from the one before it."""
    starts = np.ones(len(keys), bool)
    starts[1:] = keys[1:] != keys[:-1]
    return starts


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive spans of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + length)``, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def span_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sums of consecutive spans of ``values``. An empty span gives 0."""
    sums = np.zeros(len(lengths), values[:0].sum().dtype)
    filled = lengths > 0
    sums[filled] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][filled], dtype=sums.dtype
    )
    return sums


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive spans of ``values`` as an Arrow column."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Consecutive spans of the bytes of ``data`` as an Arrow column."""
    offsets = pa.array(lengths_to_offsets(lengths), pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(data)]
    )


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the length of each text. Null is empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one."""
    mixed = values.view(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_spans(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each of the consecutive spans of bytes. It is the same on every machine."""
    return mix64(span_sums(mix64(concat_ranges(0, lengths) << 8 | data), lengths))


def hash_windows(
    hashes: np.ndarray, owners: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the start of every run of ``width`` hashes that belong to one owner."""
    count = max(len(hashes) - width + 1, 0)
    combined = np.full(count, width, np.uint64)
    for place in range(width):
        combined *= GOLDEN_RATIO_64
        combined += hashes[place : place + count]
    starts = np.flatnonzero(owners[:count] == owners[width - 1 :])
    return mix64(combined[starts]), starts


@dataclass(frozen=True)
class Words:
    """The parts of several texts in reading order, each a place in the ``vocabulary`` of distinct parts."""

    vocabulary: pa.Array
    codes: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split at ASCII white space. A null text has no words."""
        return cls.from_lists(pc.ascii_split_whitespace(texts.fill_null("")))

    @classmethod
    def from_lists(cls, parts: pa.ListArray) -> "Words":
        """Take texts that are already split, leaving out the empty parts."""
        flat = parts.flatten()
        filled = pc.binary_length(flat).to_numpy() > 0
        encoded = (flat if filled.all() else flat.filter(filled)).dictionary_encode()
        per_text = span_sums(filled, parts.value_lengths().to_numpy())
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.intp), per_text
        )

    @property
    def owners(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)
