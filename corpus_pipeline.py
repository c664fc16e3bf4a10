"""Pipeline that turns raw documents into a packed training sequence layout.

Each stage consumes the full output of the previous one. All stages except the last preserve the document schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studyloom.llm.exact_dedup import drop_exact_duplicates
from studyloom.llm.mixing import mix_sources
from studyloom.llm.quality import drop_low_quality
from studyloom.llm.queries import MIXTURE, packing_layout, read_corpus_table
from studyloom.llm.simhash import drop_near_duplicates
from studyloom.operators.staging import stage


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers in their language and source."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to match its weight. Copies keep their ``doc_id``."""
    return mix_sources(docs, MIXTURE)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every document copy into sequences, returning one row per segment."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
