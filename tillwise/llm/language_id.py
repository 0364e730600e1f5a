"""Language identification using prediction by partial matching (Cleary and Witten, 1984; Teahan, 2000).

Each language has a tree of byte contexts with next-byte counts. A text is assigned to the language whose tree would
compress it into the fewest bits, using escape method C with full exclusion: on an unseen byte, a context escapes to
the next shorter context, where the bytes it has already seen are excluded. Escaping from the empty context falls
back to a uniform distribution over the remaining bytes.

Counts are not updated during scoring, so a code length reduces to a sum over tree *nodes*. A context node stores its
escape cost in bits. An n-gram node (a context plus the next byte) stores the cost adjustment for not having to
escape. The cost of a byte is the sum over all of its contexts and n-grams present in the tree. This sum can be split
arbitrarily, so frequent nodes are broadcast, rare nodes are joined, and the trees never need pruning.

An n-gram is packed into an integer with a leading 1 as a length marker. Contexts use the same encoding, negated.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.evaluation import unique_column_name
from tillwise.llm.arrays import (
    to_list_array,
    to_utf8_bytes,
    lengths_to_offsets,
    iter_slices,
    span_sums,
)
from tillwise.llm.frames import (
    limit_arrow_batch_size,
    cache_per_worker,
    with_computed_columns,
    with_lookup_columns,
)
from tillwise.operators.joins import join_lookup
from tillwise.sources.folders import materialize

UNDETERMINED = "und"
MAX_ORDER = 6

# Pads the context at the start of a text. This byte never occurs in valid UTF-8.
PADDING_BYTE = 0xFF
# Larger slices contain more repeated n-grams, which are counted or scored together.
SLICE_BYTES = 1 << 21


@dataclass(frozen=True)
class ContextTrees:
    """Per-language context trees with contexts of up to ``order`` bytes.

    ``nodes`` is sorted and shared by all languages. For each language, ``places`` holds indices into ``nodes`` and
    ``bits`` holds the corresponding costs.
    """

    order: int
    nodes: np.ndarray
    places: list[np.ndarray]
    bits: list[np.ndarray]

    @classmethod
    def of(
        cls, order: int, node_bits: pa.Table, languages: list[str]
    ) -> "ContextTrees":
        """Build the trees from a table with ``language``, ``node`` and ``bits`` columns."""
        nodes = np.unique(node_bits["node"].to_numpy())
        trees = [
            node_bits.filter(pc.field("language") == name).sort_by("node")
            for name in languages
        ]
        indices = [np.searchsorted(nodes, tree["node"].to_numpy()) for tree in trees]
        return cls(order, nodes, indices, [tree["bits"].to_numpy() for tree in trees])

    def find(self, query_nodes: np.ndarray) -> np.ndarray:
        """Return the index of each query node in ``nodes``, or -1 if it is missing."""
        indices = np.searchsorted(self.nodes, query_nodes, "right").astype(np.int32) - 1
        return (
            np.where(self.nodes[indices] == query_nodes, indices, -1)
            if len(self.nodes)
            else indices
        )

    def code_lengths(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, per language, the cost in bits that these nodes contribute to the last byte of each n-gram."""
        path_indices = [
            self.find(nodes) for nodes in _iter_context_nodes(ngrams, self.order)
        ]
        for node_indices, bits in zip(self.places, self.bits, strict=True):
            costs = np.zeros(len(self.nodes) + 1)
            costs[node_indices] = bits
            yield sum(costs[indices] for indices in path_indices)


@dataclass(frozen=True)
class LanguageModel:
    """Context trees for the sorted ``languages``: ``frequent`` nodes in memory, any ``rare`` nodes materialized."""

    languages: list[str]
    frequent: ContextTrees
    rare: DataFrame | None


def train_language_model(
    documents: DataFrame,
    *,
    language: str = "lang",
    text: str = "text",
    order: int = 3,
    broadcast_nodes: int = 2_000_000,
) -> LanguageModel:
    """Train a model from the byte n-gram counts of all documents, ignoring rows with a null language or text.

    Counts are pre-aggregated in each task and shuffled by language and n-gram, so no single task has to process an
    entire language. At most ``broadcast_nodes`` nodes across all trees are held in memory, at 24 bytes each, and the
    rest stay in a table. This limit affects how scoring is executed but not the scores.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")
    limit_arrow_batch_size(documents.sparkSession)
    labelled = documents.select(
        F.col(language).cast("string").alias("language"), F.col(text).alias("text")
    ).dropna()
    total = F.sum("count").alias("count")
    partial_counts = labelled.mapInArrow(
        partial(_count_ngrams, order=order),
        "language string, gram bigint, count bigint",
    )
    length_markers = F.explode(F.lit(_length_markers(order)).cast("array<bigint>"))
    exploded = (
        partial_counts.groupBy("language", "gram")
        .agg(total)
        .withColumn("mark", length_markers)
    )
    counts = materialize(
        exploded.groupBy(
            "language", "mark", _truncate_ngram(F.col("mark")).alias("gram")
        ).agg(total)
    )

    # Sum across languages so a node is frequent in all or none. Four levels per doubling give at most 256 levels.
    frequency_level = F.floor(
        4 * F.log2(F.sum("count").over(Window.partitionBy("node")))
    )
    nodes = materialize(
        _compute_node_bits(counts).select(
            "language", "node", "bits", frequency_level.alias("level")
        )
    )
    root_languages = F.collect_list(F.when(F.col("node") == -1, F.col("language")))
    languages, node_count, max_rare_level = [], 0, -1
    for level, size, names in sorted(
        nodes.groupBy("level").agg(F.count("*"), root_languages).collect(), reverse=True
    ):
        languages = sorted(languages + names)
        node_count = node_count + size
        if node_count > broadcast_nodes:
            max_rare_level = max(max_rare_level, level)

    frequent = ContextTrees.of(
        order,
        nodes.where(F.col("level") > max_rare_level).drop("level").toArrow(),
        languages,
    )
    rare = (
        nodes.where(F.col("level") <= max_rare_level).drop("level")
        if node_count > broadcast_nodes
        else None
    )
    return LanguageModel(languages, frequent, rare)


def identify_language(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Predict the language of each full text, adding or replacing the following columns.

    - ``lang_pred``: the language with the shortest code length, with ties broken alphabetically
    - ``score``: its posterior probability under a uniform prior over the model's languages
    - ``bits_per_byte``: its code length per byte, which is high for junk text and unknown languages

    The result is ``und``, 0 and null if the text is null or has no letters, or if the model is empty. Each row is
    scored independently. There is no shuffle unless the model has rare nodes, which need a second pass and a lookup.
    """
    get_trees = cache_per_worker(
        documents.sparkSession, ContextTrees, *vars(model.frequent).values()
    )
    num_languages = len(model.languages)

    def compute_code_lengths(texts: pa.Array) -> list[pa.Array]:
        ngrams, indices, lengths = _distinct_ngrams(texts, get_trees().order)
        sums = np.array(
            [
                span_sums(costs[indices], lengths)
                for costs in get_trees().code_lengths(ngrams)
            ]
        )
        is_scorable = pc.and_(
            pc.match_substring_regex(texts, r"\pL"), num_languages > 0
        )
        return [
            pc.if_else(
                is_scorable,
                to_list_array(sums.T.ravel(), np.full(len(texts), num_languages)),
                None,
            )
        ]

    bits_col = unique_column_name(documents, "bits")
    rare_bits_col = unique_column_name(documents, "rare_bits")
    languages = F.lit(model.languages).cast("array<string>")
    if model.rare is not None:
        digest = F.unhex(F.sha2(text, 256)).substr(1, 16)
        texts = documents.select(digest.alias("digest"), F.col(text).alias("text"))
        documents = with_lookup_columns(
            documents,
            digest,
            _compute_rare_node_bits(texts, model.rare, get_trees).toDF(
                "digest", rare_bits_col
            ),
        )
    scored = with_computed_columns(
        documents, text, {bits_col: "array<double>"}, compute_code_lengths, SLICE_BYTES
    )
    if model.rare is not None:
        total_bits = F.zip_with(
            bits_col,
            languages,
            lambda bits, name: bits
            + F.coalesce(F.try_element_at(rare_bits_col, name), F.lit(0.0)),
        )
        scored = scored.withColumn(bits_col, total_bits)

    min_bits = F.array_min(bits_col)
    odds_sum = F.aggregate(
        bits_col, F.lit(0.0), lambda acc, bits: acc + F.pow(2, min_bits - bits)
    )
    best_language = F.get(
        languages, F.array_position(bits_col, min_bits).cast("int") - 1
    )
    prediction_columns = {
        "lang_pred": F.coalesce(best_language, F.lit(UNDETERMINED)),
        "score": F.coalesce(1 / odds_sum, F.lit(0.0)),
        "bits_per_byte": F.try_divide(min_bits, F.octet_length(text)),
    }
    return scored.withColumns(prediction_columns).drop(bits_col, rare_bits_col)


def _compute_node_bits(counts: DataFrame) -> DataFrame:
    """Compute node costs from n-gram counts, returning ``language``, ``node``, ``count`` and ``bits``.

    A context has at most 256 n-grams and an n-gram has at most 256 one-byte extensions, which bounds the number of
    rows per window partition and join key.
    """
    ngram, count, distinct_bytes, denominator = map(
        F.col, ["gram", "count", "kinds", "room"]
    )
    context_window = Window.partitionBy("language", "context")
    ngrams = counts.withColumn("context", F.shiftright(ngram, 8))
    # In method C, the escape count is the number of distinct bytes seen in the context.
    ngrams = ngrams.withColumns(
        {
            "kinds": F.count("*").over(context_window),
            "room": F.sum(count + 1).over(context_window),
        }
    )
    suffixes = ngrams.select("language", ngram, count, denominator).toDF(
        "language", "shorter", "shorter_count", "shorter_room"
    )
    joined = ngrams.withColumn("shorter", _truncate_ngram(F.shiftright("mark", 8)))
    joined = joined.join(suffixes, ["language", "shorter"], "left")

    suffix_count = F.col("shorter_count")
    suffix_denominator = F.col("shorter_room")
    remaining_mass = (
        suffix_denominator - F.sum(suffix_count).over(context_window)
    ) / suffix_denominator
    escape_bits = F.log2(
        denominator
        / distinct_bytes
        * F.coalesce(remaining_mass, F.greatest(256 - distinct_bytes, F.lit(1)))
    )
    joined = joined.withColumns(
        {"escape": escape_bits, "is_first": ngram == F.min(ngram).over(context_window)}
    )
    delta_bits = F.log2(
        denominator / count * F.coalesce(suffix_count / suffix_denominator, F.lit(1))
    ) - F.col("escape")

    def build_node(node: Column, occurrences: Column, bits: Column) -> Column:
        return F.struct(
            node.alias("node"), occurrences.alias("count"), bits.alias("bits")
        )

    context_node = F.when(
        F.col("is_first"),
        build_node(-F.col("context"), denominator - distinct_bytes, F.col("escape")),
    )
    return joined.select(
        "language",
        F.inline(
            F.array_compact(F.array(build_node(ngram, count, delta_bits), context_node))
        ),
    )


def _compute_rare_node_bits(
    texts: DataFrame, rare_nodes: DataFrame, trees: Callable[[], ContextTrees]
) -> DataFrame:
    """Materialize a map from language to total rare-node bits for each ``digest`` whose text has rare nodes."""

    def count_missing_nodes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch.to_struct_array()):
                ngrams, ngram_indices, lengths = _distinct_ngrams(
                    chunk.field("text"), trees().order
                )
                row_indices = np.repeat(np.arange(len(chunk)), lengths)
                for path_nodes in _iter_context_nodes(ngrams, trees().order):
                    is_missing = (trees().find(path_nodes) < 0)[ngram_indices]
                    nodes, node_indices = np.unique(
                        path_nodes[ngram_indices[is_missing]], return_inverse=True
                    )
                    pairs, counts = np.unique(
                        row_indices[is_missing] << 32 | node_indices, return_counts=True
                    )
                    columns = [
                        chunk.field("digest").take(pairs >> 32),
                        nodes[pairs & 0xFFFFFFFF],
                        counts,
                    ]
                    yield pa.record_batch(columns, ["digest", "node", "count"])

    node_counts = materialize(
        texts.dropna()
        .mapInArrow(count_missing_nodes, "digest binary, node bigint, count bigint")
        .distinct()
    )
    # Decimal sums are order-independent, which preserves ties between languages.
    total_bits = (
        F.sum((F.col("count") * F.col("bits")).cast("decimal(28, 12)"))
        .cast("double")
        .alias("bits")
    )
    sums = (
        join_lookup(node_counts, rare_nodes, "node")
        .groupBy("digest", "language")
        .agg(total_bits)
    )
    bits_by_language = F.map_from_entries(
        F.collect_list(F.struct("language", "bits"))
    ).alias("bits")
    return materialize(sums.groupBy("digest").agg(bits_by_language))


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            for texts in iter_slices(
                batch["text"].filter(pc.equal(batch["language"], language)), SLICE_BYTES
            ):
                ngrams, counts = np.unique(
                    _extract_ngrams(texts, order)[0], return_counts=True
                )
                yield pa.record_batch(
                    [pa.repeat(language, len(ngrams)), ngrams, counts],
                    ["language", "gram", "count"],
                )


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte packed with its ``order`` preceding bytes (no length marker), and the text lengths."""
    data, lengths = to_utf8_bytes(texts)
    starts = lengths_to_offsets(lengths)[:-1][lengths > 0]
    packed = np.zeros((len(data), 8), np.uint8)
    for lag in range(order + 1):
        packed[:, lag] = data
        data = np.roll(data, 1)
        data[starts] = PADDING_BYTE
    return packed.view("<i8").ravel(), lengths


def _distinct_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams, the index of each byte's n-gram among them, and the text lengths."""
    ngrams, lengths = _extract_ngrams(texts, order)
    encoded = pa.array(ngrams).dictionary_encode()
    distinct, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return distinct, inverse[encoded.indices.to_numpy()], lengths


def _iter_context_nodes(ngrams: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """For each context length, yield the n-gram nodes and then the context nodes for the suffixes of ``ngrams``."""
    for marker in _length_markers(order):
        suffixes = ngrams & marker - 1 | marker
        yield suffixes
        yield -(suffixes >> 8)


def _length_markers(order: int) -> list[int]:
    return [1 << 8 * (length + 1) for length in range(order + 1)]


def _truncate_ngram(marker: Column) -> Column:
    return F.col("gram") % marker + marker
