"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was
observed, with an escape cost for each longer context. Escapes use Moffat's method C with exclusion.
Models are static after training, and a text is assigned the language with the shortest code length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.execution import register_pickle_by_value, store
from shoplens.llm.arrays import (
    factorize,
    lookup_sorted,
    flatten_bytes,
    iter_packed_ngrams,
    use_small_batches,
)
from shoplens.llm.corpus import DOCUMENT_KEY, draw, select_keyed_text, text_or_empty
from shoplens.operators.combining import lookup

register_pickle_by_value(__name__)

UNDETERMINED = "und"

_PADDING_BYTE = ord("\n")
_MAX_ORDER = 6
_MAX_MODEL_BYTES = 256 * 2**20

# One tuple per depth: sorted contexts, their escape costs, sorted n-grams (context plus next byte),
# and the cost of each n-gram's last byte. Costs are in bits.
ContextTree = list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class LanguageModels:
    order: int
    trees: dict[str, ContextTree]


def fit_language_models(
    labelled: DataFrame, order: int = 3, sample_bytes_per_language: int = 8 * 2**20
) -> LanguageModels:
    """Fit a model per ``lang`` on the ``text`` column, with contexts of up to ``order`` bytes.

    Whole texts are sampled by hash to about ``sample_bytes_per_language``; languages with less data
    are used in full. The sample is deduplicated. Rows with a missing text or language are
    ignored.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {_MAX_ORDER}.")
    use_small_batches(labelled.sparkSession)
    rows = labelled.select(F.col("lang").cast("string"), text_or_empty()).filter(
        "lang IS NOT NULL AND text != ''"
    )
    rows = rows.withColumn("draw", draw("language sample", "text"))
    sample_fraction = sample_bytes_per_language / F.sum(F.octet_length("text"))
    thresholds = rows.groupBy("lang").agg(
        F.greatest(sample_fraction, F.min("draw")).alias("cut")
    )
    sample = (
        lookup(rows, thresholds, ["lang"])
        .filter("draw <= cut")
        .select("lang", "text")
        .distinct()
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                content = flatten_bytes(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                )
                for _, ngrams in iter_packed_ngrams(*content, order + 1, _PADDING_BYTE):
                    unique_ngrams, n = np.unique(ngrams, return_counts=True)
                    yield pa.record_batch(
                        {"lang": pa.repeat(lang, len(n)), "gram": unique_ngrams, "n": n}
                    )

    counts = store(
        sample.mapInArrow(count_ngrams, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    if counts.bytes > _MAX_MODEL_BYTES:
        raise ValueError(
            "The models are too large to share. Lower the order or the sample size."
        )
    table = counts.df.toArrow()
    trees = {}
    for lang in sorted(table["lang"].unique().to_pylist()):
        lang_counts = table.filter(pc.equal(table["lang"], lang))
        trees[lang] = _build_context_tree(
            lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy(), order
        )
    return LanguageModels(order, trees)


def identify_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``lang_pred``, ``score`` and ``bits_per_byte``.

    Predictions use only the text. ``score`` is the predicted language's probability among the
    trained languages, and ``bits_per_byte`` is its exact code length divided by the text length.
    Ties go to the first language by name. Null texts and texts without letters get ``und``, score 0
    and a null ``bits_per_byte``, as do all texts if no language was trained. Duplicate rows and
    rows with a null id are preserved. Long texts are not truncated, other columns are ignored, and
    empty input yields an empty result.
    """
    prediction = _predict_language(documents.sparkSession, models)
    return (
        select_keyed_text(documents)
        .select(*DOCUMENT_KEY, prediction.alias("found"))
        .select(*DOCUMENT_KEY, "found.*")
    )


def filter_by_language(
    documents: DataFrame,
    models: LanguageModels,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the rows written in one of the trained languages, unchanged.

    A row is dropped if it is ``und``, if no language reaches ``min_score``, or if the best model
    exceeds ``max_bits_per_byte``. The default of 8 drops texts that no model can compress. If no
    language was trained, only texts without letters are dropped.
    """
    if not models.trees:
        return documents.filter(_has_letter())
    prediction = _predict_language(documents.sparkSession, models)
    return documents.filter(
        (prediction.score >= min_score)
        & (prediction.bits_per_byte <= max_bits_per_byte)
    )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _predict_language(spark: SparkSession, models: LanguageModels) -> Column:
    use_small_batches(spark)
    order = models.order
    languages = np.array([*models.trees, UNDETERMINED], object)
    broadcast_trees = spark.sparkContext.broadcast(list(models.trees.values()))

    @F.arrow_udf("lang_pred string, score double, bits_per_byte double")
    def predict(text: pa.Array, has_letter: pa.Array) -> pa.Array:
        best_idx = np.full(len(text), -1)
        score = np.zeros(len(text))
        bits_per_byte = np.zeros(len(text))
        if broadcast_trees.value:
            valid_rows = np.flatnonzero(has_letter)
            content, offsets = flatten_bytes(text.take(valid_rows))
            bits = _compute_code_lengths(broadcast_trees.value, order, content, offsets)
            best_idx[valid_rows] = bits.argmin(axis=0)
            score[valid_rows] = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
            bits_per_byte[valid_rows] = bits.min(axis=0) / np.diff(offsets)
        fields = (
            pa.array(languages[best_idx], pa.string()),
            pa.array(score),
            pa.array(bits_per_byte, mask=best_idx < 0),
        )
        return pa.StructArray.from_arrays(
            fields, ["lang_pred", "score", "bits_per_byte"]
        )

    return predict(text_or_empty(), _has_letter())


def _last_bytes(ngrams: np.ndarray, n: int) -> np.ndarray:
    return ngrams & (256**n - 1)


def _build_context_tree(
    max_order_ngrams: np.ndarray, max_order_counts: np.ndarray, order: int
) -> ContextTree:
    """Convert the highest-order n-gram counts into code lengths at every depth.

    The bytes observed after a context are a subset of those observed after its suffix. Excluding
    them from the suffix scales all remaining probabilities by the same factor, which is folded into
    the context's escape cost.
    """
    tree = []
    # The empty context backs off to a uniform distribution over bytes.
    lower_ngrams = np.arange(256)
    lower_probs = np.full(256, 1 / 256)
    for depth in range(order + 1):
        ngrams, ngram_idx = np.unique(
            _last_bytes(max_order_ngrams, depth + 1), return_inverse=True
        )
        counts = np.bincount(ngram_idx, max_order_counts)
        contexts, context_idx, n_distinct_bytes = np.unique(
            ngrams >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_idx, counts) + n_distinct_bytes
        probs = counts / totals[context_idx]
        suffix_probs = lookup_sorted(
            lower_ngrams, lower_probs, _last_bytes(ngrams, max(depth, 1)), 0.0
        )
        escape_weights = (
            n_distinct_bytes / totals / (1 - np.bincount(context_idx, suffix_probs))
        )
        tree.append((contexts, -np.log2(escape_weights), ngrams, -np.log2(probs)))
        lower_ngrams, lower_probs = ngrams, probs
    return tree


def _compute_code_lengths(
    trees: list[ContextTree], order: int, content: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return code lengths in bits, with one row per tree and one column per text."""
    lengths = np.zeros((len(trees), len(offsets) - 1))
    for rows, packed_ngrams in iter_packed_ngrams(
        content, offsets, order + 1, _PADDING_BYTE
    ):
        unique_ngrams, inverse_idx = factorize(packed_ngrams)
        for total, tree in zip(lengths, trees):
            bits = np.full(len(unique_ngrams), 8.0)
            for depth, (contexts, escape_bits, ngrams, byte_bits) in enumerate(tree):
                lookup_keys = _last_bytes(unique_ngrams, depth + 1)
                backoff_bits = bits + lookup_sorted(
                    contexts, escape_bits, lookup_keys >> 8, 0.0
                )
                bits = lookup_sorted(ngrams, byte_bits, lookup_keys, backoff_bits)
            total += np.bincount(rows, bits[inverse_idx], len(total))
    return lengths
