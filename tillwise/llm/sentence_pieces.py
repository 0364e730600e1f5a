"""SentencePiece encoding and decoding using the multithreaded ``tokenizers`` library.

The tokenizer is rebuilt from the model file (see ``piece_model``). Because it can differ from the original on edge
cases, encoding supports a parity check against the ``sentencepiece`` package and a round-trip check.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillwise.llm.arrays import (
    Words,
    to_binary_array,
    to_list_array,
    to_utf8_bytes,
    lengths_to_offsets,
    span_sums,
)
from tillwise.llm.frames import cache_per_worker, with_computed_columns
from tillwise.llm.piece_model import (
    SPACE_MARKER,
    PieceModel,
    build_decoder,
    build_encoder,
)
from tillwise.llm.word_memo import SLICE_BYTES, WordCache


def encode_pieces(
    documents: DataFrame,
    model_file: str,
    *,
    verify: bool = True,
    threads: int = 2,
    text: str = "text"
) -> DataFrame:
    """Add the token ``ids`` of each full text, without BOS or EOS tokens. No shuffle is required.

    With ``verify``, also add ``parity`` (the ``sentencepiece`` package produces the same ids for every word) and
    ``round_trip`` (the ids decode to exactly the input text, which may be false if the model normalises its input).
    Existing columns with those names are replaced. Empty text yields no ids; null text yields null in all three.

    ``model_file`` is read on the driver. Each Python worker encodes its batches with ``threads`` threads; the thread
    count is fixed by the first job that the worker runs.
    """
    get_codec = cache_per_worker(
        documents.sparkSession,
        Codec,
        _load_validated_model(model_file),
        threads,
        verify,
    )
    output_schema = {"ids": "array<int>"} | (
        {"parity": "boolean", "round_trip": "boolean"} if verify else {}
    )

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids, parity = get_codec().encode(texts)
        return (
            [ids, parity, pc.equal(get_codec().decode(ids), texts)] if verify else [ids]
        )

    return with_computed_columns(documents, text, output_schema, encode, SLICE_BYTES)


def decode_pieces(
    encoded: DataFrame, model_file: str, *, ids: str = "ids", text: str = "text"
) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, replacing any existing column with that name. No shuffle is required.

    Control tokens are skipped, and a run of byte tokens that is invalid UTF-8 yields one U+FFFD per token. The text
    is null if the list is null or contains a null or out-of-vocabulary id.
    """
    get_codec = cache_per_worker(
        encoded.sparkSession, Codec, _load_validated_model(model_file)
    )
    return with_computed_columns(
        encoded,
        F.col(ids),
        {text: "string"},
        lambda id_lists: [get_codec().decode(id_lists)],
    )


class Codec:
    """Encodes and decodes Arrow arrays with a tokenizer rebuilt from a SentencePiece model."""

    def __init__(self, model_bytes: bytes, threads: int = 2, verify: bool = False):
        os.environ.update(
            TOKENIZERS_PARALLELISM=str(threads > 1).lower(),
            RAYON_NUM_THREADS=str(threads),
        )
        model = PieceModel.parse(model_bytes)
        self.encoder = build_encoder(model)
        self.by_word = model.keeps_words_apart
        id_to_token, self.decoder = build_decoder(model)
        self.spellings = np.array(id_to_token, object)
        self.original = (
            SentencePieceProcessor(model_proto=model_bytes) if verify else None
        )
        self.memo = WordCache(self._encode_batch)

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each text's token ids and whether they match the reference encoder."""
        words = _pre_tokenise(texts, self.by_word)
        null_mask = texts.is_null()
        encodings = self.memo.look_up(words.vocabulary)
        ids = encodings.field("ids").take(words.codes)
        offsets = lengths_to_offsets(
            span_sums(ids.value_lengths().to_numpy(), words.per_text)
        )
        mismatch_counts = span_sums(
            encodings.field("differs").to_numpy(zero_copy_only=False)[words.codes],
            words.per_text,
        )
        id_lists = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), ids.flatten(), mask=null_mask
        )
        return id_lists, pc.if_else(null_mask, None, mismatch_counts == 0)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        invalid_counts = span_sums((ids < 0) | (ids >= len(self.spellings)), lengths)
        valid_mask = id_lists.is_valid().to_numpy(zero_copy_only=False) & (
            invalid_counts == 0
        )
        texts = [
            (
                self.decoder.decode(self.spellings[token_ids].tolist())
                if is_valid
                else None
            )
            for token_ids, is_valid in zip(
                np.split(ids, lengths_to_offsets(lengths)[1:-1]),
                valid_mask,
                strict=True,
            )
        ]
        return pa.array(texts, pa.string())

    def _encode_batch(self, words: list[str]) -> pa.Array:
        ids = [
            encoding.ids
            for encoding in self.encoder.encode_batch_fast(
                words, add_special_tokens=False
            )
        ]
        reference_ids = (
            self.original.encode(words, num_threads=1)
            if self.original and words
            else ids
        )
        mismatches = pa.array(
            [
                actual != expected
                for actual, expected in zip(ids, reference_ids, strict=True)
            ],
            pa.bool_(),
        )
        return pa.StructArray.from_arrays(
            [pa.array(ids, pa.list_(pa.int32())), mismatches], ["ids", "differs"]
        )


def _load_validated_model(model_file: str) -> bytes:
    """Read and validate the model bytes, so that an invalid model fails before any task starts."""
    model_bytes = Path(model_file).read_bytes()
    PieceModel.parse(model_bytes)
    return model_bytes


def _pre_tokenise(texts: pa.Array, by_word: bool) -> Words:
    """Split texts into words if ``by_word`` is set; otherwise keep each text as a single segment.

    A text is split at the first space of each run, unless that space starts or ends the text or follows a
    ``SPACE_MARKER``. The delimiter is dropped because the model's dummy prefix replaces it.
    """
    data, lengths = to_utf8_bytes(texts)
    offsets = lengths_to_offsets(lengths)
    first_indices = offsets[:-1][lengths > 0]
    last_indices = offsets[1:][lengths > 0] - 1
    is_delimiter = (data == ord(" ")) & by_word
    is_delimiter[1:] &= ~is_delimiter[:-1]
    is_delimiter[3:] &= ~np.logical_and.reduce(
        [data[i : i - 3] == byte for i, byte in enumerate(SPACE_MARKER.encode())]
    )
    is_delimiter[first_indices] = is_delimiter[last_indices] = False

    is_word_start = np.roll(is_delimiter, 1)
    is_word_start[first_indices] = True
    keep_mask = ~is_delimiter
    word_lengths = np.diff(
        np.flatnonzero(is_word_start[keep_mask]), append=np.count_nonzero(keep_mask)
    )
    return Words.from_lists(
        to_list_array(
            to_binary_array(data[keep_mask], word_lengths).view(pa.string()),
            span_sums(is_word_start, lengths),
        )
    )
