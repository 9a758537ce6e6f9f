"""Exact deduplication against a minimal perfect hash index of the existing corpus.

Grouping and lookups use only digests. Texts are shuffled only to verify candidate duplicates
byte for byte against the canonical text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.execution import store, materialize_as_parquet
from shoplens.functions.columns import column
from shoplens.llm.corpus import (
    DOCUMENT_KEY,
    keep_documents,
    select_keyed_text,
    text_or_empty,
    exclude_documents,
)
from shoplens.llm.digest_index import DigestIndex
from shoplens.operators.combining import lookup


def build_history_index(history: DataFrame) -> DigestIndex:
    """Index the distinct texts of a corpus, using each text's largest ``doc_id`` as canonical."""
    return _build_index(
        select_keyed_text(history).select("doc_id", _text_digest().alias("digest"))
    )


def find_exact_duplicates(
    documents: DataFrame,
    history: DataFrame | None = None,
    index: DigestIndex | None = None,
) -> DataFrame:
    """Map each document to the canonical document with the same text.

    Texts found in ``history`` map to their canonical id there; pass a saved ``index`` of that
    history to avoid rebuilding it. Other texts are grouped, and the largest ``doc_id`` is kept.
    Without a history, the upper half of the id range is indexed instead, since those rows take
    precedence anyway, so the largest id is always kept.

    Returns ``doc_id``, ``keep_id``, ``group_size`` (the number of ``documents`` rows with this text),
    ``kept``, ``text_sha256``, ``text_hash`` and ``n_rows``. Rows with the same id and text are
    reported once, with their count in ``n_rows``. Null text is treated as empty; no other
    normalization is applied. Null ids have the lowest priority. Long texts are compared in full,
    other columns are ignored, and empty input produces an empty result.
    """
    if history is None and index is not None:
        raise ValueError(
            "An index needs its history, against which texts are compared."
        )
    stored_digests = store(
        select_keyed_text(documents)
        .groupBy(*DOCUMENT_KEY, _text_digest().alias("digest"))
        .agg(F.count("*").alias("n_rows")),
        middle_id=F.expr("min(doc_id) DIV 2 + max(doc_id) DIV 2"),
    )
    doc_digests = stored_digests.df
    if history is None:
        index = _build_index(
            doc_digests.filter(F.col("doc_id") > stored_digests.metrics["middle_id"])
        )
    digest_groups = store(doc_digests.groupBy("digest").agg(*_group_aggregates()))
    probe_results = (index or build_history_index(history)).probe(digest_groups)
    keep_id = F.when(F.col("is_member"), F.col("winner")).otherwise(F.col("keep_id"))
    duplicate_groups = probe_results.filter(
        (F.col("group_size") > 1) | ~keep_id.eqNullSafe(F.col("keep_id"))
    )
    duplicate_groups = store(
        duplicate_groups.select("digest", keep_id.alias("keep_id"), "is_member")
    )

    candidate_keys = lookup(
        doc_digests.drop("n_rows"), duplicate_groups, ["digest"], "inner"
    )
    candidates = materialize_as_parquet(
        lookup(select_keyed_text(documents), candidate_keys, DOCUMENT_KEY, "inner")
    ).df
    verified = _verify_text_matches(candidates, _fetch_kept_texts(candidates, history))
    is_unique = F.col("group_size").isNull()
    keep_id = F.when(is_unique, F.col("doc_id")).otherwise(F.col("keep_id"))
    return lookup(doc_digests, verified, DOCUMENT_KEY).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", "n_rows").alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "text_hash",
        "n_rows",
    )


def drop_exact_duplicates(
    documents: DataFrame,
    history: DataFrame | None = None,
    index: DigestIndex | None = None,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, unchanged, one per id and text."""
    duplicates = store(
        find_exact_duplicates(documents, history, index).filter(
            "NOT kept OR n_rows > 1"
        ),
        n_repeated=F.count_if("kept"),
    )
    unique_documents = exclude_documents(documents, duplicates.df)
    if not duplicates.metrics["n_repeated"]:
        return unique_documents
    row = F.struct(*map(column, documents.columns))
    duplicate_key_groups = keep_documents(
        documents, duplicates.df.filter("kept")
    ).groupBy("doc_id", text_or_empty())
    return unique_documents.union(
        duplicate_key_groups.agg(F.min_by(row, F.to_json(row)).alias("row")).select(
            "row.*"
        )
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2("text", 256))


def _group_aggregates() -> list[Column]:
    return [F.max("doc_id").alias("keep_id"), F.sum("n_rows").alias("group_size")]


def _build_index(doc_digests: DataFrame) -> DigestIndex:
    return DigestIndex.build(
        doc_digests.groupBy("digest").agg(F.max("doc_id").alias("winner"))
    )


def _fetch_kept_texts(candidates: DataFrame, history: DataFrame | None) -> DataFrame:
    """Look up the ``kept_text`` for each candidate ``digest`` by its canonical id."""
    canonical_texts = candidates.filter("doc_id <=> keep_id").select("digest", "text")
    if history is not None:
        history_keys = (
            candidates.filter("is_member")
            .selectExpr("keep_id AS doc_id", "digest")
            .distinct()
        )
        history_matches = lookup(
            select_keyed_text(history), history_keys, ["doc_id"], "inner"
        )
        canonical_texts = canonical_texts.union(
            history_matches.filter(_text_digest() == F.col("digest")).select(
                "digest", "text"
            )
        )
    return canonical_texts.groupBy("digest").agg(F.min("text").alias("kept_text"))


def _verify_text_matches(
    candidates: DataFrame, canonical_texts: DataFrame
) -> DataFrame:
    """Compare each candidate with its canonical text and assign ``keep_id`` and ``group_size``.

    A text that differs from the canonical text, e.g. because the index is stale, is not a duplicate
    of it. Such texts are grouped by their exact bytes instead.
    """
    comparisons = store(
        lookup(candidates, canonical_texts, ["digest"])
        .selectExpr(
            *DOCUMENT_KEY,
            "digest",
            "keep_id AS winner",
            "nullif(text, kept_text) AS other_text"
        )
        .groupBy(*DOCUMENT_KEY, "digest", "winner", "other_text")
        .agg(F.count("*").alias("n_rows"))
    ).df
    text_groups = (
        comparisons.groupBy("digest", "winner", "other_text")
        .agg(*_group_aggregates())
        .withColumn("keep_id", F.expr("if(other_text IS NULL, winner, keep_id)"))
    )
    return lookup(
        comparisons, text_groups.drop("winner"), ["digest", "other_text"]
    ).select(*DOCUMENT_KEY, "keep_id", "group_size")
