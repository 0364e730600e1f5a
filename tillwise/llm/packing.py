"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

``tokenise_and_split`` produces pieces, ``pack_pieces`` assigns them to sequences, and ``assemble_sequences``
concatenates their token ids. Ids are stored in the binary format that trainers read: four bytes each, little-endian.
"""

import math
import os
from collections import defaultdict
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tillwise.functions.evaluation import unique_column_name
from tillwise.llm.arrays import (
    Words,
    to_binary_array,
    to_list_array,
    concat_ranges,
    iter_slices,
    span_sums,
)
from tillwise.llm.bin_search import best_fit_decreasing, improve_packing
from tillwise.llm.frames import (
    columns_except,
    cache_per_worker,
    with_computed_columns,
    with_lookup_columns,
)
from tillwise.llm.word_memo import SLICE_BYTES, WordCache
from tillwise.session import choose_task_count
from tillwise.sources.folders import materialize
from tillwise.sources.tables import union_all

# Minimum number of lots that justifies another task, and maximum that one task should pack sequentially.
LOTS_PER_TASK = (1, 32)
# Maximum number of lots whose least-filled sequences are merged into one lot for repacking.
POOLED_LOTS = 16

_PIECE_SCHEMA = "piece: int, start: bigint, length: bigint, ids: binary"

# A tokenizer is assumed to be whitespace-insensitive if encoding this text whole and word by word gives the same ids.
_SPACING_PROBE = " The cat's  12\tcafés,\n\n(and\r\nNew York) \x0b\u0301x \x0c'll . . <|endoftext|> 東 京 "


def tokenise_and_split(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    capacity: int = 2048,
    end_id: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise each full text, append ``end_id``, and split it into pieces of ``capacity`` tokens plus a remainder.

    Returns ``key``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids``. A null or empty text
    produces one piece containing only ``end_id``. Every row is processed, including duplicates and rows with a null
    key. Special token strings are encoded as ordinary text. ``tokenizer_file`` is read where the job is submitted.
    """
    get_encoder = cache_per_worker(
        documents.sparkSession, _build_encoder, Path(tokenizer_file).read_text("utf-8")
    )

    def split_into_pieces(texts: pa.Array) -> list[pa.Array]:
        ids, lengths = get_encoder()(texts)
        ids = np.insert(ids, np.cumsum(lengths), end_id).astype("<u4")
        lengths = lengths + 1
        piece_counts = -(-lengths // capacity)
        piece_indices = concat_ranges(0, piece_counts)
        sizes = np.minimum(
            np.repeat(lengths, piece_counts) - piece_indices * capacity, capacity
        )
        fields = [
            piece_indices.astype(np.int32),
            piece_indices * capacity,
            sizes,
            to_binary_array(ids, 4 * sizes),
        ]
        return [
            to_list_array(
                pa.StructArray.from_arrays(fields, ["piece", "start", "length", "ids"]),
                piece_counts,
            )
        ]

    pieces = with_computed_columns(
        documents.select(key, text),
        text,
        {"pieces": f"array<struct<{_PIECE_SCHEMA}>>"},
        split_into_pieces,
        SLICE_BYTES,
    )
    return pieces.select(key, F.inline("pieces"))


def pack_pieces(
    pieces: DataFrame,
    *,
    capacity: int = 2048,
    key: str = "doc_id",
    lot_size: int = 16_384,
) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence, replacing columns with those names.

    ``pieces`` requires ``key``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length fails the job.
    Other columns are passed through, so drop ``ids`` if only the plan is needed. Empty input produces empty output.

    Pieces are hash-partitioned into lots of about ``lot_size`` rows, so each lot has a representative mix of lengths.
    Lots are packed independently, with equal lengths ordered by key. The least-filled sequences are then merged into
    progressively fewer lots of that size and repacked, until one lot remains. Repacking never adds a sequence.
    """
    lot_col, row_id_col, splits_col, repack_col = (
        unique_column_name(pieces, name) for name in ("lot", "row", "parts", "light")
    )
    input_columns = columns_except(pieces, ["sequence_id", "offset"])
    indexed = materialize(
        pieces.select(*input_columns, F.monotonically_increasing_id().alias(row_id_col))
    )
    num_lots = max(math.ceil(indexed.count() / lot_size), 1)
    bucketed = indexed.withColumn(
        lot_col, F.pmod(F.xxhash64(key, "piece"), F.lit(num_lots))
    )

    # Only duplicate keys can skew a lot. Salt skewed lots using the materialized row ids.
    skewed_lots = (
        bucketed.groupBy(lot_col)
        .agg(F.floor(F.count("*") / lot_size).alias(splits_col))
        .where(F.col(splits_col) > 1)
    )
    skewed_lots = materialize(skewed_lots)
    salt = F.coalesce(F.pmod(F.xxhash64(row_id_col), F.col(splits_col)), F.lit(0))
    bucketed = with_lookup_columns(bucketed, F.col(lot_col), skewed_lots)
    bucketed = bucketed.withColumn(lot_col, F.col(lot_col) + num_lots * salt).drop(
        row_id_col, splits_col
    )
    num_lot_ids = num_lots * (skewed_lots.agg(F.max(splits_col)).first()[0] or 1)
    fan_in = min(num_lot_ids, POOLED_LOTS)

    def assign_sequences(
        rows: pa.Table, initial_bins: dict[int, list[int]]
    ) -> pa.Table:
        rows = rows.sort_by([(key, "ascending"), ("piece", "ascending")])
        bins = improve_packing(list(initial_bins.values()), capacity)
        bin_indices, offsets = _compute_bin_positions(rows["length"].to_pylist(), bins)
        rows = rows.append_column(
            "sequence_id", [np.array(list(initial_bins))[bin_indices]]
        ).append_column("offset", [offsets])
        return rows.append_column(
            repack_col,
            [_mark_lightest_bins(bins, capacity, lot_size // fan_in)[bin_indices]],
        )

    def pack(rows: pa.Table) -> pa.Table:
        lengths = rows["length"].to_pylist()
        if not all(length and 0 < length <= capacity for length in lengths):
            raise ValueError(f"every piece must have a length from 1 to {capacity}")
        return assign_sequences(
            rows,
            dict(
                enumerate(
                    best_fit_decreasing(lengths, capacity),
                    rows[lot_col][0].as_py() << 32,
                )
            ),
        )

    def repack(rows: pa.Table) -> pa.Table:
        initial_bins = defaultdict(list)
        for sequence_id, length in sorted(
            zip(
                rows["sequence_id"].to_pylist(), rows["length"].to_pylist(), strict=True
            )
        ):
            initial_bins[sequence_id].append(length)
        return assign_sequences(
            rows.drop_columns(["sequence_id", "offset", repack_col]), initial_bins
        )

    def apply_per_lot(
        df: DataFrame, lot_count: int, func: Callable[[pa.Table], pa.Table]
    ) -> DataFrame:
        num_partitions = choose_task_count(
            pieces.sparkSession, lot_count, *LOTS_PER_TASK
        )
        return (
            df.repartition(num_partitions, lot_col)
            .groupBy(lot_col)
            .applyInArrow(func, schema)
        )

    schema = (
        StructType(list(bucketed.schema))
        .add("sequence_id", "long")
        .add("offset", "long")
        .add(repack_col, "boolean")
    )
    packed = apply_per_lot(bucketed, num_lots, pack)
    completed = []
    while num_lot_ids > 1:
        packed = materialize(packed)
        num_lot_ids = math.ceil(num_lot_ids / fan_in)
        completed.append(packed.where(~F.col(repack_col)))
        to_repack = packed.where(F.col(repack_col)).withColumn(
            lot_col, F.floor(F.col(lot_col) / fan_in)
        )
        packed = apply_per_lot(to_repack, min(num_lots, num_lot_ids), repack)
    return union_all(*completed, packed).drop(lot_col, repack_col)


def assemble_sequences(packed: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per ``sequence_id`` with its ``length``, ``ids``, and its pieces' ``keys`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", F.col(key).alias("key"), "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces)
        .select(
            "sequence_id",
            "length",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.key").alias("keys"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _compute_bin_positions(
    lengths: list[int], bins: list[list[int]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin index and the offset within that bin for each item in ``lengths``."""
    rows_by_length = defaultdict(list)
    for row_index in reversed(range(len(lengths))):
        rows_by_length[lengths[row_index]].append(row_index)
    bin_indices, offsets = np.zeros((2, len(lengths)), np.int64)
    for bin_index, sizes in enumerate(bins):
        offset = 0
        for size in sizes:
            row_index = rows_by_length[size].pop()
            bin_indices[row_index], offsets[row_index] = bin_index, offset
            offset += size
    return bin_indices, offsets


def _mark_lightest_bins(
    bins: list[list[int]], capacity: int, item_budget: int
) -> np.ndarray:
    """Mark underfull bins, least-filled first, until their total item count exceeds ``item_budget``."""
    mask = np.zeros(len(bins), bool)
    for load, bin_index in sorted(
        (sum(sizes), bin_index) for bin_index, sizes in enumerate(bins)
    ):
        if load == capacity or item_budget < 0:
            break
        mask[bin_index] = True
        item_budget -= len(bins[bin_index])
    return mask


def _build_encoder(
    definition: str,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build a function that encodes texts into a flat array of token ids and an array of per-text token counts."""
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> pa.Array:
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))

    def encode_by_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = pa.concat_arrays(
            [encode(chunk.to_pylist()) for chunk in iter_slices(texts.fill_null(""))]
        )
        return ids.flatten().to_numpy(), ids.value_lengths().to_numpy().astype(np.int64)

    def encode_by_word(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts)
        ids = word_cache.look_up(words.vocabulary).take(words.codes)
        return ids.flatten().to_numpy(), span_sums(
            pc.list_value_length(ids).to_numpy(), words.per_text
        )

    word_cache = WordCache(encode)
    ignores_whitespace = (
        encode([_SPACING_PROBE]).flatten() == encode(_SPACING_PROBE.split()).flatten()
    )
    return encode_by_word if ignores_whitespace else encode_by_text
