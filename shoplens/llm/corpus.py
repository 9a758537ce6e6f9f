"""Helpers for document keys, deterministic sampling and filtering a corpus by key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.execution import store

DOCUMENT_KEY = ["doc_id", "text_hash"]


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def select_keyed_text(documents: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and non-null ``text``, followed by ``extra_columns``."""
    return documents.select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty(),
        *extra_columns,
    )


def draw(seed: int | str, *columns: str | Column) -> Column:
    """Return a hash-based pseudorandom number in [0, 1) that is stable across runs and retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(2**53)


def exclude_documents(documents: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return ``documents`` rows, unchanged, whose ``DOCUMENT_KEY`` is not in ``excluded_keys``."""
    return _filter_by_key(documents, excluded_keys, "left_anti")


def keep_documents(documents: DataFrame, included_keys: DataFrame) -> DataFrame:
    """Return ``documents`` rows, unchanged, whose ``DOCUMENT_KEY`` is in ``included_keys``."""
    return _filter_by_key(documents, included_keys, "left_semi")


def _filter_by_key(documents: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    join_keys = store(keys_df.select(*DOCUMENT_KEY)).for_join().alias("named")
    same_id = F.col("corpus.doc_id").cast("bigint").eqNullSafe(F.col("named.doc_id"))
    same_text = F.xxhash64(text_or_empty("corpus.text")) == F.col("named.text_hash")
    return documents.alias("corpus").join(join_keys, same_id & same_text, how)
