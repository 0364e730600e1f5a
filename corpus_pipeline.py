"""Build packed training sequences from raw documents: quality rules, classifier, near-deduplication and packing.

Each stage takes a SparkSession, the previous stage's output and the data directory.
Every stage except the last preserves its input schema.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm import host_rules, near_duplicates, quality_classifier
from tillwise.llm.queries import build_packing_plan, read_corpus_table
from tillwise.sources.folders import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, too-short and repetitive documents, and all documents from sources with a high failure rate."""
    return host_rules.drop_rejected(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as low quality. If there are no labels, keep all documents.

    The model is trained on the labelled documents in ``sf_dir``, since the rules have already removed most
    low-quality examples from ``docs``.
    """
    training_dfs = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return quality_classifier.drop_low_quality(
        docs, quality_classifier.train_quality_model(*training_dfs)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest id in each cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its position in a 2,048-token sequence. Null text is treated as empty."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_dedup", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
