"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

One n-gram model is trained on target text and one on the whole corpus, with the same order,
smoothing and vocabulary. A document that the target model predicts better than the background
model does resembles the target, regardless of its absolute perplexity.

The vocabulary comes from a public byte-level tokenizer, so there are no out-of-vocabulary tokens
and none are pruned. N-gram counts are exact, and the models are stored as DataFrames. The most
frequent entries are broadcast to the executors; the remaining n-grams are looked up with a join.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.execution import (
    Stored,
    get_broadcast_threshold,
    register_pickle_by_value,
    store,
)
from shoplens.llm.arrays import (
    factorize,
    lookup_sorted,
    flatten_bytes,
    iter_packed_ngrams,
    use_small_batches,
)
from shoplens.llm.corpus import DOCUMENT_KEY, select_keyed_text, text_or_empty
from shoplens.llm.vocabulary import (
    MULTILINGUAL_VOCABULARY,
    broadcast_vocabulary,
    build_tokenizer,
)
from shoplens.operators.combining import lookup

register_pickle_by_value(__name__)

_MODELS = ("target", "background")
_TOKEN_BITS = 16
_PADDING_TOKEN = 2**_TOKEN_BITS - 1
_MAX_ORDER = 64 // _TOKEN_BITS
_TOKENS_SCHEMA = "doc_id bigint, text_hash bigint, tokens binary"
_COUNTS_SCHEMA = "ngram bigint, n bigint"


def cross_entropy_difference(
    documents: DataFrame,
    target: DataFrame,
    order: int = 2,
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Score each document against the ``text`` of ``target``, with ``documents`` as the background.

    Both models use interpolated Witten-Bell smoothing with a uniform base distribution. An empty
    target yields a uniform target model.

    Returns ``doc_id``, ``text_hash``, ``n_tokens``, ``target_loss`` and ``background_loss`` in bits
    per token, and ``score``, the target loss minus the background loss. Lower scores are closer to
    the target. Null or empty texts have no tokens and null losses. Rows with the same id and text
    all count towards the background model but are deduplicated in the output. Long texts are not
    truncated, other columns are ignored, and empty ``documents`` yields an empty result.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"The order must be between 1 and {_MAX_ORDER}.")
    vocabulary = broadcast_vocabulary(
        documents.sparkSession, vocabulary_path, MULTILINGUAL_VOCABULARY
    )
    vocab_size = build_tokenizer(vocabulary.value).n_vocab
    if vocab_size > _PADDING_TOKEN:
        raise ValueError(f"The vocabulary may have at most {_PADDING_TOKEN} tokens.")

    use_small_batches(documents.sparkSession)
    tokenize = partial(_tokenize, vocabulary)
    count_ngrams = partial(_count_ngrams, order)
    corpus = store(select_keyed_text(documents).mapInArrow(tokenize, _TOKENS_SCHEMA)).df
    # Fuse both steps: chained mapInArrow calls need two Python workers, and their memory, per task.
    target_counts = target.select(text_or_empty()).mapInArrow(
        lambda batches: count_ngrams(tokenize(batches)), _COUNTS_SCHEMA
    )
    background_counts = corpus.select("tokens").mapInArrow(count_ngrams, _COUNTS_SCHEMA)
    counts = store(
        target_counts.selectExpr("ngram", "n AS target", "0L AS background")
        .union(background_counts.selectExpr("ngram", "0L", "n"))
        .groupBy("ngram")
        .agg(*(F.sum(model).alias(model) for model in _MODELS))
    ).df
    ngram_costs = store(
        _with_probabilities(counts, order, vocab_size)
        .filter("background > 0")
        .selectExpr(
            "ngram", "background AS n", *(f"-log2(p_{m}) AS {m}_bits" for m in _MODELS)
        )
    )

    totals = _sum_bits_per_document(corpus, ngram_costs, order)
    loss_exprs = (
        f"try_divide({model}_bits, n_tokens) AS {model}_loss" for model in _MODELS
    )
    return totals.selectExpr(
        *DOCUMENT_KEY, "n_tokens DIV n_rows AS n_tokens", *loss_exprs
    ).withColumn("score", F.col("target_loss") - F.col("background_loss"))


def _tokenize(
    vocabulary: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with a binary ``tokens`` column of token ids, two bytes each."""
    tokenizer = build_tokenizer(vocabulary.value)
    for batch in batches:
        token_ids = (tokenizer.encode_to_numpy(text.as_py()) for text in batch["text"])
        tokens = pa.array(
            [row.astype("<u2").tobytes() for row in token_ids], pa.binary()
        )
        yield batch.append_column("tokens", tokens).drop_columns("text")


def _iter_ngrams(
    tokens: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    content, offsets = flatten_bytes(tokens)
    return iter_packed_ngrams(content.view("<u2"), offsets // 2, order, _PADDING_TOKEN)


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, ngrams in _iter_ngrams(batch["tokens"], order):
            yield pa.record_batch(
                list(np.unique(ngrams, return_counts=True)), ["ngram", "n"]
            )


def _with_probabilities(counts: DataFrame, order: int, vocab_size: int) -> DataFrame:
    """Add each model's probability of an n-gram's last token, given the tokens before it."""
    ngrams = counts.withColumns(
        {
            "context": F.shiftrightunsigned("ngram", _TOKEN_BITS),
            "suffix": F.col("ngram").bitwiseAND(2 ** (_TOKEN_BITS * (order - 1)) - 1),
        }
    )
    context_stats = ngrams.groupBy("context").agg(
        *(F.sum(model).alias(f"total_{model}") for model in _MODELS),
        *(F.count_if(F.col(model) > 0).alias(f"types_{model}") for model in _MODELS),
    )
    if order == 1:
        ngrams = ngrams.withColumns(
            {f"lower_{model}": F.lit(1 / vocab_size) for model in _MODELS}
        )
    else:
        by_suffix = ngrams.groupBy(F.col("suffix").alias("ngram"))
        lower_order_counts = store(
            by_suffix.agg(*(F.sum(model).alias(model) for model in _MODELS))
        ).df
        lower_order_probs = _with_probabilities(
            lower_order_counts, order - 1, vocab_size
        ).selectExpr(
            "ngram AS suffix", *(f"p_{model} AS lower_{model}" for model in _MODELS)
        )
        ngrams = lookup(ngrams, lower_order_probs, ["suffix"])
    smoothed_exprs = (
        f"coalesce(try_divide({m} + types_{m} * lower_{m}, total_{m} + types_{m}), lower_{m})"
        for m in _MODELS
    )
    return lookup(ngrams, context_stats, ["context"]).selectExpr(
        *counts.columns,
        *(f"{expr} AS p_{model}" for model, expr in zip(_MODELS, smoothed_exprs)),
    )


def _select_most_frequent(ngram_costs: Stored) -> DataFrame:
    """Return the most frequent n-grams that fit in a broadcast, in whole log2 frequency buckets."""
    if ngram_costs.is_small:
        return ngram_costs.df
    max_rows = (
        get_broadcast_threshold(ngram_costs.df.sparkSession)
        * ngram_costs.rows
        // ngram_costs.bytes
    )
    bucket = F.floor(F.log2("n"))
    bucket_sizes = sorted(
        ngram_costs.df.groupBy(bucket).count().collect(), reverse=True
    )
    within_limit = np.cumsum([size for _, size in bucket_sizes]) <= max_rows
    return ngram_costs.df.filter(bucket > bucket_sizes[within_limit.sum()][0])


def _sum_bits_per_document(
    corpus: DataFrame, ngram_costs: Stored, order: int
) -> DataFrame:
    """Aggregate ``n_rows``, total ``n_tokens`` and each model's total bits by ``DOCUMENT_KEY``."""
    bits_columns = [f"{model}_bits" for model in _MODELS]
    frequent_costs = _select_most_frequent(ngram_costs).toArrow().sort_by("ngram")
    broadcast_costs = corpus.sparkSession.sparkContext.broadcast(
        (
            frequent_costs["ngram"].to_numpy(),
            np.stack([frequent_costs[name] for name in bits_columns], axis=1),
        )
    )

    def sum_frequent_bits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros((len(_MODELS), len(batch)))
            n_rare = np.zeros(len(batch), np.int32)
            rare_chunks = [np.empty(0, np.int64)]
            for rows, ngrams in _iter_ngrams(batch["tokens"], order):
                unique_ngrams, inverse_idx = factorize(ngrams)
                bits = lookup_sorted(*broadcast_costs.value, unique_ngrams, np.nan)
                is_rare = np.isnan(bits[:, 0])[inverse_idx]
                rare_chunks.append(ngrams[is_rare])
                n_rare += np.bincount(rows[is_rare], minlength=len(batch))
                for total, model_bits in zip(sums, np.nan_to_num(bits.T)):
                    total += np.bincount(rows, model_bits[inverse_idx], len(batch))
            rare_by_row = pa.ListArray.from_arrays(
                np.cumsum([0, *n_rare]), np.concatenate(rare_chunks)
            )
            passthrough = batch.drop_columns("tokens")
            yield pa.record_batch(
                [*passthrough.columns, *sums, rare_by_row],
                [*passthrough.column_names, *bits_columns, "rare"],
            )

    preaggregated = store(
        corpus.selectExpr(
            *DOCUMENT_KEY, "length(tokens) DIV 2 AS n_tokens", "tokens"
        ).mapInArrow(
            sum_frequent_bits,
            "doc_id bigint, text_hash bigint, n_tokens bigint, "
            "target_bits double, background_bits double, rare array<bigint>",
        )
    ).df
    partial_sums = preaggregated.drop("rare").withColumn("n_rows", F.lit(1))
    if not ngram_costs.is_small:
        rare_ngrams = preaggregated.select(
            *DOCUMENT_KEY, F.explode("rare").alias("ngram")
        )
        rare_costs = lookup(rare_ngrams, ngram_costs, ["ngram"], "inner").select(
            *DOCUMENT_KEY, *bits_columns
        )
        partial_sums = partial_sums.unionByName(rare_costs, allowMissingColumns=True)
    sum_columns = ["n_rows", "n_tokens", *bits_columns]
    return partial_sums.groupBy(*DOCUMENT_KEY).agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )
