"""Extract the main text of web pages by inferring each host's template (based on Arasu and Garcia-Molina, 2003).

A token's occurrence vector holds its count on each page of a host. Tokens generated by the same template fragment
always co-occur, so they share a vector and form an equivalence class. Frequent classes with consistent order and
nesting make up the template; everything else is page content that fills its slots.

No task needs all of a host's pages: vectors are compared by a fingerprint aggregated across tasks, and each page
votes independently on the order and nesting of its classes. Likewise, no row holds all of a host's classes. A page
is joined only to the classes for its layout (its set of element paths), so its template scales with the size of
the page rather than the host.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillwise.functions.evaluation import unique_column_name
from tillwise.llm.frames import with_computed_columns, with_lookup_columns
from tillwise.llm.html_outline import KIND_MASK, OPEN, Outline
from tillwise.llm.html_slots import Template, TokenClasses, extract_main_text
from tillwise.llm.url_filter import url_host
from tillwise.sources.folders import materialize

# Maximum number of layouts whose deserialized classes are cached per task.
CACHED_LAYOUTS = 128
# Templates are deserialized once per slice of pages of this size.
SLICE_BYTES = 4 << 20

# One row per slot of a class arrangement, with the number of pages voting for it and their total prose in that slot.
_ARRANGEMENT_COUNTS_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        **dict.fromkeys(
            ["arrangement", "parent", "pages", "place", "token", "votes", "prose"],
            pa.int64(),
        ),
    }
)


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for including a token class in a host's template.

    A class must appear on at least ``min_pages`` distinct pages, regardless of host size. It is valid if the fraction
    of those pages with the same order and nesting exceeds ``agreement``, which must be at least 0.5.
    """

    min_pages: int = 3
    agreement: float = 0.8


def infer_templates(
    pages: DataFrame,
    thresholds: TemplateThresholds = TemplateThresholds(),
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Infer a template per ``host`` from all its pages, returning a materialized DataFrame with one row per class.

    A class applies to pages containing the element ``path``. Its ``definition`` is JSON with the ordered ``tokens``,
    the enclosing ``parent`` class and the mean prose lengths in ``slots``. Identical pages are deduplicated, and
    pages without a host or HTML are ignored.
    """
    columns = {
        "tokens": "array<bigint>",
        "prose": "array<int>",
        "counts": "map<bigint, int>",
        "paths": "array<bigint>",
    }
    outlines = _compute_per_page(pages, url, html, columns, _parse_outlines)

    candidates = _group_classes_by_layout(
        outlines,
        _index_classes_by_path(_find_frequent_classes(outlines, thresholds)),
        "candidates",
    )
    with_candidates = with_lookup_columns(
        outlines.drop("counts", "paths"), F.col("layout"), candidates, "inner"
    )
    arrangement_counts = with_candidates.mapInArrow(
        _count_arrangements, from_arrow_schema(_ARRANGEMENT_COUNTS_SCHEMA)
    )
    return _index_classes_by_path(_select_valid_classes(arrangement_counts, thresholds))


def extract_text(
    pages: DataFrame, templates: DataFrame, url: str = "url", html: str = "html"
) -> DataFrame:
    """Add each page's main ``text`` and its ``template_tokens`` count, replacing any columns with those names.

    The article is taken from the smallest container whose slots hold most of the host's variable prose on average.
    Its blocks are joined by single spaces, with character references decoded, whitespace collapsed, and template
    notices and boilerplate removed. If no template matches, e.g. for a host with few pages, the page's own prose
    lengths replace the host averages. Null HTML yields empty text, and every input row gets its own result.
    """
    layout_col = unique_column_name(pages, "layout")
    template_col = unique_column_name(pages, "template")
    layouts = _compute_per_page(
        pages, url, html, {"paths": "array<bigint>"}, _parse_layouts
    )

    def extract_batch(rows: pa.StructArray) -> list[pa.Array]:
        encoded = rows.field("template").fill_null("[]").dictionary_encode()
        parsed = [
            Template(json.loads(definition))
            for definition in encoded.dictionary.to_pylist()
        ]
        pairs = zip(
            rows.field("html").to_pylist(), encoded.indices.to_pylist(), strict=True
        )
        texts, match_counts = zip(
            *(extract_main_text(page, parsed[index]) for page, index in pairs),
            strict=True
        )
        return [pa.array(texts, pa.string()), pa.array(match_counts, pa.int64())]

    with_layout = with_lookup_columns(
        pages,
        F.xxhash64(url_host(url), html),
        layouts.select("page", F.col("layout").alias(layout_col)),
    )
    with_template = with_lookup_columns(
        with_layout,
        F.col(layout_col),
        _group_classes_by_layout(layouts, templates, template_col),
    ).drop(layout_col)
    source = F.struct(F.col(html).alias("html"), F.col(template_col).alias("template"))
    columns = {"text": "string", "template_tokens": "bigint"}
    return with_computed_columns(
        with_template, source, columns, extract_batch, SLICE_BYTES
    ).drop(template_col)


def _compute_per_page(
    pages: DataFrame, url: str, html: str, columns: Mapping[str, str], compute: Callable
) -> DataFrame:
    """Materialize one row per distinct ``page`` with its ``host``, ``layout`` and the computed ``columns``."""
    valid_pages = (
        pages.select(url_host(url).alias("host"), F.col(html).alias("html"))
        .where(F.col("host") != "")
        .dropna()
    )
    parsed = with_computed_columns(
        valid_pages.withColumn("page", F.xxhash64("host", "html")),
        "html",
        columns,
        compute,
    ).drop("html")
    return materialize(
        parsed.dropDuplicates(["page"]).withColumn(
            "layout", F.xxhash64("host", "paths")
        )
    )


def _parse_outlines(pages: pa.Array) -> list[pa.Array]:
    tokens, prose = zip(
        *((page.tokens, page.prose) for page in map(Outline, pages.to_pylist())),
        strict=True
    )
    counts = pa.array(
        [list(Counter(page_tokens).items()) for page_tokens in tokens],
        pa.map_(pa.int64(), pa.int32()),
    )
    return [
        pa.array(tokens, pa.list_(pa.int64())),
        pa.array(prose, pa.list_(pa.int32())),
        counts,
        _distinct_element_paths(tokens),
    ]


def _parse_layouts(pages: pa.Array) -> list[pa.Array]:
    return [_distinct_element_paths(Outline(page).tokens for page in pages.to_pylist())]


def _distinct_element_paths(pages: Iterable[list[int]]) -> pa.Array:
    """Return each page's distinct opening tokens in ascending order."""
    return pa.array(
        [
            sorted({token for token in tokens if token & KIND_MASK == OPEN})
            for tokens in pages
        ],
        pa.list_(pa.int64()),
    )


def _find_frequent_classes(
    outlines: DataFrame, thresholds: TemplateThresholds
) -> DataFrame:
    """Return ``host``, ``tokens`` and ``pages`` for classes that meet ``min_pages`` and contain markup.

    Text-only classes are excluded because a passage quoted by several articles also has its own vector. All tokens
    of a class appear on each of its pages, so class size is bounded by page size.
    """
    occurrences = outlines.select(
        "host", "page", F.explode("counts").alias("token", "count")
    )
    fingerprint = F.bit_xor(F.xxhash64("page", "count")).alias("vector")
    page_count = F.count("*").alias("pages")
    tokens = (
        occurrences.groupBy("host", "token")
        .agg(fingerprint, page_count)
        .where(F.col("pages") >= thresholds.min_pages)
    )
    classes = tokens.groupBy("host", "vector", "pages").agg(
        F.sort_array(F.collect_list("token")).alias("tokens")
    )
    return classes.where(F.exists("tokens", _opens_element))


def _count_arrangements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each page's class arrangements and pre-aggregate identical ones within each batch."""

    @lru_cache(CACHED_LAYOUTS)
    def parse_candidates(candidates_json: str) -> tuple[TokenClasses, dict[int, int]]:
        entries = json.loads(candidates_json)
        page_counts = {min(entry["tokens"]): entry["pages"] for entry in entries}
        return TokenClasses(entry["tokens"] for entry in entries), page_counts

    for batch in batches:
        votes_by_arrangement = defaultdict(list)
        for page in batch.to_struct_array():
            host, (classes, page_counts) = page["host"].as_py(), parse_candidates(
                page["candidates"].as_py()
            )
            tokens, prose = (
                page[column].values.to_numpy().tolist()
                for column in ("tokens", "prose")
            )
            for class_id, arrangement in classes.arrange(tokens, prose).items():
                if arrangement.valid:
                    mean_slots = [
                        slot // arrangement.occurs for slot in arrangement.slots
                    ]
                    votes_by_arrangement[
                        host,
                        tuple(arrangement.order),
                        arrangement.parent,
                        page_counts[class_id],
                    ].append(mean_slots)
        rows = [
            (
                host,
                hash(order),
                parent,
                page_count,
                position,
                token,
                len(votes),
                sum(slot_lengths),
            )
            for (host, order, parent, page_count), votes in votes_by_arrangement.items()
            for position, (token, slot_lengths) in enumerate(
                zip(order, zip(*votes, strict=True), strict=True)
            )
        ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_ARRANGEMENT_COUNTS_SCHEMA))
        )


def _select_valid_classes(
    arrangement_counts: DataFrame, thresholds: TemplateThresholds
) -> DataFrame:
    """Return ``host``, ``tokens``, ``parent`` and ``slots`` for classes that exceed the agreement threshold."""
    group_keys = ["host", "arrangement", "parent", "pages"]
    totals = F.sum("votes").alias("votes"), F.sum("prose").alias("prose")
    slots = arrangement_counts.groupBy(*group_keys, "place", "token").agg(*totals)
    valid_slots = slots.where(F.col("votes") > thresholds.agreement * F.col("pages"))
    slot = F.struct(
        "place", "token", F.round(F.col("prose") / F.col("votes"), 1).alias("prose")
    )
    ordered = valid_slots.groupBy(*group_keys).agg(
        F.sort_array(F.collect_list(slot)).alias("ordered")
    )
    return ordered.select("host", "ordered.token", "parent", "ordered.prose").toDF(
        "host", "tokens", "parent", "slots"
    )


def _index_classes_by_path(classes: DataFrame) -> DataFrame:
    """Materialize each class keyed by one of its element paths. Its tokens co-occur, so any ``path`` works."""
    path = F.array_min(F.filter("tokens", _opens_element)).alias("path")
    definition = F.to_json(F.struct(*classes.drop("host").columns)).alias("definition")
    return materialize(classes.select("host", path, definition))


def _group_classes_by_layout(
    pages: DataFrame, classes: DataFrame, output_col: str
) -> DataFrame:
    """Materialize one row per page ``layout`` with a JSON array of its classes in ``output_col``."""
    paths = (
        pages.select("host", "layout", "paths")
        .distinct()
        .withColumn("path", F.explode("paths"))
        .drop("paths")
    )
    join_key = F.xxhash64("host", "path")
    joined = with_lookup_columns(
        paths,
        join_key,
        classes.select(join_key.alias("element"), "definition"),
        "inner",
    )
    json_array = F.concat(
        F.lit("["),
        F.array_join(F.sort_array(F.collect_list("definition")), ","),
        F.lit("]"),
    )
    return materialize(joined.groupBy("layout").agg(json_array.alias(output_col)))


def _opens_element(token: Column) -> Column:
    return token.bitwiseAND(KIND_MASK) == OPEN
