"""Corpus jobs. Each runs an operator with its production settings on a full table from a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import (
    host_rules,
    html_templates,
    language_id,
    near_duplicates,
    packing,
    prefix_forest,
    quality_classifier,
    sentence_pieces,
    url_filter,
    warc,
)
from tillwise.llm.url_filter import UrlRule
from tillwise.sources.folders import resolve_job_folder, materialize
from tillwise.sources.schemas import to_ddl
from tillwise.sources.tables import table_path

TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<float>"},
}

URL_RULES = [
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
]

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``TABLES`` from Parquet."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(table_path(data_dir, name))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    URLs that match ``URL_RULES`` provide the training labels, and the model generalises that policy to unmatched URLs.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    model = url_filter.train_url_model(url_filter.apply_rules(pages, URL_RULES))
    classified = url_filter.filter_urls(pages, URL_RULES, model)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality. One of five folds is excluded from training and flagged ``held_out``."""
    documents = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").where(~_in_fold(0, 5))
    scored = quality_classifier.score_quality(
        documents, quality_classifier.train_quality_model(documents, labels)
    )
    return scored.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return prefix_forest.find_nearest_neighbours(
        embeddings.where(F.col("vec_id") % 20 == 0), embeddings, 20
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page using the template inferred for its host."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = html_templates.extract_text(
        pages, html_templates.infer_templates(pages)
    )
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "template_tokens")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates. The document with the smallest id identifies its cluster and is ``kept``."""
    clusters = near_duplicates.assign_duplicate_clusters(
        read_corpus_table(spark, data_dir, "documents")
    )
    return clusters.select(
        "doc_id",
        "class_id",
        F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk after packing into 2,048-token sequences."""
    return build_packing_plan(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences, replacing each chunk's token ids with a checksum."""
    chunks = packing.tokenise_and_split(
        documents, _resolve_tokenizer_path(tokenizer_dir, WORD_TOKENIZER)
    )
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language. One of three folds is excluded from training and flagged ``held_out``."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = language_id.train_language_model(documents.where(~_in_fold(1, 3)))
    predictions = language_id.identify_language(documents, model)
    return predictions.select(
        "doc_id",
        _in_fold(1, 3).alias("held_out"),
        "lang_pred",
        "score",
        "bits_per_byte",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and flag it ``kept`` unless it or its source fails the quality rules."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    metrics = materialize(host_rules.check_documents(documents).drop("text"))
    flagged = host_rules.apply_host_rules(
        metrics, host_rules.compute_host_failure_rates(metrics)
    )
    return flagged.select(
        "doc_id", *host_rules.METRIC_COLUMNS, "base_failed", "kept", "host_failure_rate"
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece token ids, with reference parity and round-trip checks."""
    documents = read_corpus_table(spark, data_dir, "documents")
    encoded = sentence_pieces.encode_pieces(
        documents, _resolve_tokenizer_path(tokenizer_dir, PIECE_MODEL)
    )
    return encoded.select(
        "doc_id", F.array_size("ids").alias("n_tokens"), "ids", "parity", "round_trip"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC to ``archives/version=N``, then read them back and return per-record metadata."""
    archive_dir = (
        (resolve_job_folder(spark, output_dir) / "archives").next("version").path
    )
    warc.write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    payload_cols = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = warc.read_warc(spark, archive_dir).withColumns(payload_cols)
    join_keys = ["record_id", "refers_to_record"]
    return warc.resolve_revisits(
        records.select("page_id", *payload_cols, "record_type", *join_keys),
        payload_cols,
    ).drop(*join_keys)


JOBS = [
    url_verdicts,
    quality_scores,
    embedding_neighbours,
    page_texts,
    near_duplicate_classes,
    packed_pieces,
    document_languages,
    rule_verdicts,
    encoded_documents,
    archived_pages,
]


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
