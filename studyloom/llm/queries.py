"""Reports that each apply one corpus operator to the tables in a folder.

The folder contains ``documents.parquet`` (doc_id, text, lang, source), ``pages.parquet`` (page_id, url, html) and
``labels.parquet`` (doc_id, toxic).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    crc32,
    expr,
    lower,
    lpad,
    sha2,
    unhex,
)

from studyloom.folders import new_scratch_folder
from studyloom.llm.exact_dedup import find_exact_duplicates
from studyloom.llm.license_scan import scan_licenses, load_default_rules
from studyloom.llm.mixing import Mixture, plan_mix
from studyloom.llm.packing import split_documents, place_pieces
from studyloom.llm.quality import evaluate_quality
from studyloom.llm.rows import join_lookup
from studyloom.llm.simhash import find_near_duplicates
from studyloom.llm.token_store import read_token_store, write_token_store
from studyloom.llm.tokenizing import ID_TYPE, get_tokenizer_path
from studyloom.llm.toxicity import score_toxicity, train_toxicity
from studyloom.llm.url_filter import evaluate_urls, build_rule_table
from studyloom.sources.landed import table_path

MIXTURE = Mixture(weights=(1, 2, 3), max_repeats=3)
SEQUENCE_TOKENS = 1024
BASE_PHRASES = ("gnu general public license", "apache license", "cc by", "mit license")
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read_corpus_table(
    spark: SparkSession, folder: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the corpus folder."""
    return spark.read.parquet(table_path(str(folder), table))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the positions and labels of :data:`BASE_PHRASES` matches per document, plus the full scan's labels."""
    rules = load_default_rules()
    base_rule_ids = [
        rule_id for rule_id, rule in enumerate(rules) if rule.pattern in BASE_PHRASES
    ]
    scanned = scan_licenses(read_corpus_table(spark, folder), rules)
    return scanned.withColumn(
        "base",
        F.filter("detections", lambda detection: detection["rule"].isin(base_rule_ids)),
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(base.label, labels)), ',') AS labels",
        "score",
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group, keep flag and SHA-256 of its text with whitespace removed."""
    groups = find_exact_duplicates(
        read_corpus_table(spark, folder), summarise=lambda text: unhex(sha2(text, 256))
    )
    return groups.withColumn("text_sha256", lower(F.hex("summary"))).drop("summary")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main statistics, whether it fails the base rules, and whether it is kept."""
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = evaluate_quality(read_corpus_table(spark, folder))
    return results.select("doc_id", *stat_columns, "base_failed", "kept", "distance")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count sampled per document for a corpus-sized mix with source weights cycling through 1, 2, 3."""
    plan = plan_mix(read_corpus_table(spark, folder), MIXTURE)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, excluding the texts and labels of the 20% ``held_out`` split from training.

    Training documents labeled toxic are the positive examples. Non-toxic labels are only used to estimate the prior.
    """
    docs = read_corpus_table(spark, folder).select("doc_id", "text")
    is_held_out = expr("coalesce(crc32(string(doc_id)) % 5 = 0, false)")
    labels = read_corpus_table(spark, folder, "labels").filter(~is_held_out)
    labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    n_toxic, prior = labels.agg(count_if(col("toxic") == 1), avg("toxic")).first()
    positives = join_lookup(
        docs,
        labels.filter("toxic = 1").select("doc_id"),
        n_toxic,
        "doc_id",
        "left_semi",
    )
    model = train_toxicity(positives, docs.filter(~is_held_out), prior or 0.0)
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents to a token store and read back each document's offset, length and checksum."""
    store_path = new_scratch_folder(spark, "tokens")
    write_token_store(
        read_corpus_table(spark, folder), store_path, get_tokenizer_path(), end_id=2
    )
    return read_token_store(spark, store_path).selectExpr(
        "doc_id",
        "start",
        f"length(ids) DIV {ID_TYPE.itemsize} AS n_tokens",
        "crc32(ids) AS ids_crc32",
        "byte_length",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash over three-word shingles and its component at Hamming distance <= 3."""
    groups = find_near_duplicates(
        read_corpus_table(spark, folder), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the :data:`URL_RULES` allow or block each page. Pages that no rule fits are allowed."""
    return evaluate_urls(
        read_corpus_table(spark, folder, "pages"), build_rule_table(spark, URL_RULES)
    )


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return each document chunk's position in the packed sequences, with a checksum in place of its token ids."""
    chunks = split_documents(docs, get_tokenizer_path(), SEQUENCE_TOKENS, end_id=0)
    chunk_checksums = chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return place_pieces(chunk_checksums, SEQUENCE_TOKENS)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the :func:`packing_layout` of all documents."""
    return packing_layout(read_corpus_table(spark, folder))
