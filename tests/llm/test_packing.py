"""Tests for splitting documents, packing pieces and assembling sequences."""

import math
import random
import zlib
from collections import Counter
from itertools import chain, combinations, permutations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import make_documents_df, prose, stored, table
from tests.support import to_pandas, collect_sorted_tuples
from tillwise.llm import queries
from tillwise.llm.bin_search import best_fit_decreasing, improve_packing
from tillwise.llm.packing import assemble_sequences, tokenise_and_split, pack_pieces
from tillwise.llm.word_memo import WordCache


def reference_pieces(tokenizer_file, texts: dict, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    pieces = []
    tokenizer.encode_special_tokens = True
    for doc_id, text in sorted(texts.items()):
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            pieces.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
    return pieces


def count_sequences(packed_df, capacity: int) -> int:
    pieces = to_pandas(packed_df).sort_values("offset")
    end_offsets = pieces.groupby("sequence_id")["length"].cumsum()
    assert (pieces["offset"] + pieces["length"] == end_offsets).all()
    assert end_offsets.max() <= capacity
    return pieces["sequence_id"].nunique()


def test_local_search_uses_fewer_bins_than_best_fit():
    initial_bins = best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)
    assert initial_bins == [[4, 4], [3, 3, 3], [3]]
    assert list(map(sorted, improve_packing(initial_bins, 10))) == [
        [3, 3, 4],
        [3, 3, 4],
    ]


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.integers(1, 60), max_size=40))
def test_local_search_preserves_items_and_reaches_local_optimum(sizes):
    initial_bins = best_fit_decreasing(sizes, 60)
    bins = improve_packing(initial_bins, 60)
    assert Counter(chain(*bins)) == Counter(sizes)
    assert all(sum(items) <= 60 for items in bins)
    assert len(bins) <= len(initial_bins)
    if len(bins) > math.ceil(sum(sizes) / 60):
        for target, source in permutations(bins, 2):
            for num_removed, num_added in ((0, 1), (1, 1), (1, 2), (2, 1)):
                swaps = product(
                    combinations(target, num_removed), combinations(source, num_added)
                )
                deltas = {sum(added) - sum(removed) for removed, added in swaps}
                assert not any(
                    delta > 0 and sum(source) < sum(target) + delta <= 60
                    for delta in deltas
                )


def test_word_cache_reuses_values_and_respects_max_bytes():
    computed_words = []

    def to_uppercase(words: list[str]) -> pa.Array:
        computed_words.extend(words)
        return pa.array([word.upper() for word in words], pa.string())

    cache = WordCache(to_uppercase, max_bytes=400)
    for words in (
        ["a", "b"],
        ["b", "c", "a"],
        [],
        [f"word{i}" for i in range(100)],
        ["word99", "a"],
    ):
        assert cache.look_up(pa.array(words, pa.string())).to_pylist() == [
            word.upper() for word in words
        ]
        assert cache.words.nbytes + cache.values.nbytes <= 400
    assert [computed_words.count(word) for word in ("a", "b", "word99")] == [1, 1, 2]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_match_reference_tokenizer_on_edge_cases(spark, tokenizer_dir, name):
    rng = random.Random(1)
    alphabet = [
        *"aAJİΣsn't.,!9 \n\t\x0b\x1c\x85\u00a0\u0301\u030c\u3000東😀\0",
        "<|endoftext|>",
    ]
    texts = [None, "", " ", "a " * 15, "a " * 16, prose(1, 20_000), "x" * 5000]
    texts += ["".join(rng.choices(alphabet, k=rng.randint(1, 25))) for _ in range(3000)]
    pieces_df = tokenise_and_split(
        make_documents_df(spark, texts).withColumn("pieces", F.lit(1)),
        tokenizer_dir / name,
        capacity=16,
    )
    assert collect_sorted_tuples(pieces_df) == reference_pieces(
        tokenizer_dir / name, dict(enumerate(texts)), 16
    )


def test_sequences_contain_token_ids_of_their_pieces(spark, tokenizer_dir):
    docs_df = make_documents_df(spark, [prose(i, i) for i in range(60)])
    pieces_df = tokenise_and_split(
        docs_df, tokenizer_dir / queries.WORD_TOKENIZER, capacity=64
    )
    packed_df = pack_pieces(
        pieces_df.withColumn("offset", F.lit("stale")), capacity=64, lot_size=50
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_sequences(packed_df, 64)
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert (
            sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)]
            == piece.ids
        )
        assert sequence["keys"][sequence.offsets.index(piece.offset)] == piece.doc_id
    assert collect_sorted_tuples(
        pack_pieces(pieces_df.repartition(7), capacity=64, lot_size=50)
    ) == collect_sorted_tuples(packed_df)


def test_skewed_key_is_distributed_across_lots(spark):
    rows = [(None, 0, 3)] * 900 + [(doc_id, 0, 7) for doc_id in range(100)]
    packed_df = pack_pieces(
        table(spark, rows, doc_id="bigint", piece="int", length="bigint"),
        capacity=10,
        lot_size=50,
    )
    count_sequences(packed_df, 10)
    lot_sizes = to_pandas(packed_df)["sequence_id"].floordiv(1 << 32).value_counts()
    assert lot_sizes.sum() == 1000
    assert lot_sizes.max() < 100


@pytest.mark.parametrize("count", [200, 2000])
def test_underfilled_sequences_are_merged_across_lots(spark, count):
    rows = [(doc_id, 0, 1) for doc_id in range(count)]
    packed_df = pack_pieces(
        table(spark, rows, doc_id="bigint", piece="int", length="bigint"),
        capacity=10,
        lot_size=50,
    )
    assert collect_sorted_tuples(packed_df.drop("sequence_id", "offset")) == rows
    assert count_sequences(packed_df, 10) == count // 10


def test_piece_exceeding_capacity_raises(spark):
    with pytest.raises(PythonException, match="from 1 to 10"):
        pack_pieces(
            table(spark, [(1, 0, 11)], doc_id="bigint", piece="int", length="bigint"),
            capacity=10,
        ).collect()


def test_job_packs_all_pieces_within_one_sequence_of_lower_bound(
    spark, medium_data, tokenizer_dir
):
    texts = {row["doc_id"]: row["text"] for row in stored(medium_data, "documents")}
    pieces = reference_pieces(tokenizer_dir / queries.WORD_TOKENIZER, texts, 2048)
    expected = [(*piece, zlib.crc32(token_bytes)) for *piece, token_bytes in pieces]
    packed_df = queries.packed_pieces(spark, medium_data)
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert collect_sorted_tuples(packed_df.drop("sequence_id", "offset")) == expected
    assert (
        count_sequences(packed_df, 2048)
        <= math.ceil(sum(piece[3] for piece in expected) / 2048) + 1
    )
