"""Queries that run the corpus operators on a data directory. Each takes ``(spark, data_dir)``.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source), ``benchmark``
(item_id, text), ``labels`` (doc_id, quality, toxic) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.decontamination import benchmark_overlap
from shoplens.llm.exact_dedup import find_exact_duplicates
from shoplens.llm.html_extraction import extract_main_text, fit_weights, label_by_markup
from shoplens.llm.language_id import fit_language_models, identify_languages
from shoplens.llm.line_dedup import deduplicate_lines
from shoplens.llm.lm_scoring import cross_entropy_difference
from shoplens.llm.mixing import CorpusMixture
from shoplens.llm.secret_scan import PATTERN_KINDS, find_secrets
from shoplens.llm.simhash import find_near_duplicates
from shoplens.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from shoplens.operators.combining import create_literal_table, lookup
from shoplens.sources.tables import read_table

URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matching items."""
    overlap_df = benchmark_overlap(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and decision for a rebalanced 50% sample."""
    return (
        CorpusMixture(read_table(spark, data_dir, "documents"))
        .decisions()
        .drop("text_hash")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 1 of an earlier line."""
    return deduplicate_lines(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id", "text", "n_lines", "CAST(size(removed_lines) AS BIGINT) AS n_removed"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest id with identical text."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_hash", "n_rows"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    return identify_languages(
        documents, fit_language_models(documents.filter(~is_held_out))
    ).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def quality_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to those labelled high quality, relative to the corpus."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    high_quality_ids = (
        read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    )
    target_df = lookup(documents, high_quality_ids, ["doc_id"], "left_semi")
    return cross_entropy_difference(documents, target_df).drop("text_hash")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights trained on pages whose markup identifies it."""
    pages = read_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(pages, fit_weights(label_by_markup(pages)))
    return extracted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict under ``URL_RULES`` and the matching rule."""
    rules = create_literal_table(spark, URL_RULES, RULE_SCHEMA)
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)
