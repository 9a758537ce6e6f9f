"""Corpus mixing to target proportions by iterative proportional fitting (Deming and Stephan, 1940).

Documents are stratified into cells by source, language and topic. The cells' token weights are
rescaled for each margin in turn (raking) until all marginal targets are met. A cell's weight is
then the sampling probability of each of its documents.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.execution import Stored, register_pickle_by_value, store
from shoplens.functions.columns import column, map_values
from shoplens.llm.arrays import flatten_bytes, use_small_batches
from shoplens.llm.corpus import DOCUMENT_KEY, draw, select_keyed_text, text_or_empty
from shoplens.operators.combining import lookup

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class TemperatureSampling:
    """Target shares proportional to ``tokens ** exponent``: 1 keeps the mix, 0 makes it uniform."""

    exponent: float


Target = Mapping[str, float] | TemperatureSampling

DEFAULT_TARGETS: Mapping[str, Target] = {
    "source": TemperatureSampling(0.3),
    "lang": TemperatureSampling(0.7),
    "topic": TemperatureSampling(0.9),
}

# Regexes that infer the topic for corpora without a topic column. The first match wins.
TOPIC_PATTERNS = {
    "legal": r"licen[sc]e|copyright|rights reserved|public domain|terms of (?:use|service)",
    "software": r"\w = [\w\"']|#include|function\(|\bdef \w+\(",
    "science": r"theorem|hypothesis|et al\.|doi\.org",
    "commerce": r"add to cart|free shipping|in stock|[$€£]\d+[.,]\d\d",
    "contact": r"\w@\w+\.\w|\(\d{3}\) \d{3}-\d{4}",
}
GENERAL_TOPIC = "general"

_TOLERANCE = 1e-6
# Without a cap, the weights of fully sampled cells would grow until they overflow.
_MAX_WEIGHT = 1e12


class CorpusMixture:
    """Sampling weights that select ``token_share`` of a corpus's tokens in the target proportions.

    ``targets`` maps each column to a ``TemperatureSampling`` or to relative weights for its values;
    values without a weight are not sampled. ``topic`` is inferred from the ``topic_cues`` regexes,
    or read from the column if ``topic_cues`` is None. Tokens are delimited by ASCII whitespace and
    control characters.

    Sampling is without replacement. A value with too few tokens to meet its target is included in
    full, and the others keep their proportions. If targets conflict, the first takes precedence.

    Null is treated as its own category. A text without tokens has probability 0. Sampling depends
    only on ``seed``, id and text, so duplicate rows are kept or dropped together. Long texts are
    not truncated, other columns are ignored, and empty input produces empty output.
    """

    def __init__(
        self,
        documents: DataFrame,
        targets: Mapping[str, Target] = DEFAULT_TARGETS,
        token_share: float = 0.5,
        seed: int = 0,
        topic_cues: Mapping[str, str] | None = TOPIC_PATTERNS,
        max_sweeps: int = 200,
    ):
        if not targets or not 0 < token_share <= 1:
            raise ValueError(
                "A mix needs a target, and a token share above 0 and at most 1."
            )
        use_small_batches(documents.sparkSession)
        self._documents, self._seed = documents, seed
        self._names = {f"margin_{i}": name for i, name in enumerate(targets)}
        self._values = [
            _margin_value(name, topic_cues).alias(m) for m, name in self._names.items()
        ]
        n_tokens = F.arrow_udf(_count_tokens, "bigint")(text_or_empty()).alias(
            "n_tokens"
        )
        self._rows = store(
            select_keyed_text(documents, *self._values, n_tokens).drop("text")
        ).df
        margin_targets = dict(zip(self._names, targets.values()))
        self._weights = store(_fit(self._rows, margin_targets, token_share, max_sweeps))

    def decisions(self) -> DataFrame:
        """Return the sampling decision for each row.

        The output has ``DOCUMENT_KEY``, the target columns, ``n_tokens``, ``probability`` and
        ``selected``.
        """
        decisions_df = self._decided(self._rows, F.col("n_tokens") > 0)
        target_cols = (
            F.col(margin).alias(name) for margin, name in self._names.items()
        )
        return decisions_df.select(
            *DOCUMENT_KEY, *target_cols, "n_tokens", "probability", "selected"
        )

    def sample(self) -> DataFrame:
        """Return the sampled rows unchanged, filtering during the scan instead of joining on id."""
        row_struct = F.struct(*map(column, self._documents.columns)).alias("row")
        keyed_df = select_keyed_text(self._documents, *self._values, row_struct)
        decisions_df = self._decided(keyed_df, F.col("text").rlike(r"[^\x00-\x20]"))
        return decisions_df.filter("selected").select("row.*")

    def _decided(self, df: DataFrame, has_tokens: Column) -> DataFrame:
        return (
            lookup(df, self._weights, list(self._names))
            .withColumn(
                "probability", F.when(has_tokens, _cap_weight("weight")).otherwise(0.0)
            )
            .withColumn(
                "selected", draw(self._seed, *DOCUMENT_KEY) < F.col("probability")
            )
        )


def _margin_value(name: str, topic_cues: Mapping[str, str] | None) -> Column:
    """Return a string column with each row's value for the named margin."""

    @F.arrow_udf("string")
    def infer_topic(text: pa.Array) -> pa.Array:
        topics = pa.repeat(GENERAL_TOPIC, len(text))
        for label, pattern in reversed(topic_cues.items()):
            is_match = pc.match_substring_regex(text, pattern, ignore_case=True)
            topics = pc.if_else(is_match, label, topics)
        return topics

    is_derived = name == "topic" and topic_cues is not None
    return infer_topic(text_or_empty()) if is_derived else column(name).cast("string")


def _count_tokens(text: pa.Array) -> pa.Array:
    content, offsets = flatten_bytes(text)
    is_delimiter = content <= ord(" ")
    follows_delimiter = np.append(True, is_delimiter)
    follows_delimiter[offsets] = True
    token_starts = np.flatnonzero(follows_delimiter[:-1] & ~is_delimiter)
    return pa.array(np.diff(np.searchsorted(token_starts, offsets)))


def _cap_weight(weight_col: str) -> Column:
    return F.least(weight_col, F.lit(1.0))


def _fit(
    df: DataFrame, targets: Mapping[str, Target], token_share: float, max_sweeps: int
) -> DataFrame:
    """Return each cell's margin values and raked ``weight``."""
    cells = store(
        df.filter("n_tokens > 0")
        .groupBy(*targets)
        .agg(F.sum("n_tokens").alias("tokens")),
        tokens=F.sum("tokens"),
    )
    token_budget = token_share * (cells.metrics["tokens"] or 0)
    cells_df = cells.df.withColumn("weight", F.lit(float(token_share)))
    for margin, target in targets.items():
        cells_df = lookup(
            cells_df,
            _compute_token_targets(cells.df, margin, target, token_budget),
            [margin],
        )
    cells = store(cells_df)

    rake_fn = _rake_in_memory if cells.is_small else _rake_distributed
    raked_df, max_delta = rake_fn(cells, list(reversed(targets)), max_sweeps)
    if max_delta > _TOLERANCE:
        logging.getLogger(__name__).warning(
            "The mix still moved by %g in its last sweep.", max_delta
        )
    return raked_df.select(*targets, "weight")


def _compute_token_targets(
    cells: DataFrame, margin: str, target: Target, token_budget: float
) -> DataFrame:
    """Compute the target token count for each value of a margin."""
    if isinstance(target, TemperatureSampling):
        share = F.pow(F.sum("tokens"), target.exponent)
    elif min(target.values(), default=0) < 0:
        raise ValueError("A target weight cannot be negative.")
    else:
        share = F.coalesce(map_values(margin, target).cast("double"), F.lit(0.0))
    shares = store(
        cells.groupBy(margin).agg(share.alias("share")), total=F.sum("share")
    )
    tokens_per_share = token_budget / (shares.metrics["total"] or 1)
    return shares.df.select(
        margin, (F.col("share") * tokens_per_share).alias(f"{margin}_goal")
    )


def _rake_in_memory(
    cells: Stored, margins: list[str], max_sweeps: int
) -> tuple[DataFrame, float]:
    """Rake a cell table that is known to be small on the driver.

    Returns the weights and the largest change in sampling probability in the last iteration.
    """
    table = cells.df.orderBy(*margins).toArrow()
    tokens = table["tokens"].to_numpy()
    weights = table["weight"].to_numpy()
    codes_by_margin = {
        m: pc.index_in(table[m], table[m].unique()).to_numpy() for m in margins
    }
    max_delta = 0.0
    for _ in range(max_sweeps):
        prev_probs = weights.clip(max=1)
        for margin, codes in codes_by_margin.items():
            totals = np.bincount(codes, tokens * weights.clip(max=1))[codes]
            scaled = (
                weights
                * table[f"{margin}_goal"].to_numpy()
                / np.where(totals > 0, totals, 1)
            )
            weights = scaled.clip(max=_MAX_WEIGHT)
        max_delta = np.abs(weights.clip(max=1) - prev_probs).max(initial=0)
        if max_delta <= _TOLERANCE:
            break
    raked_table = table.select(margins).append_column("weight", pa.array(weights))
    return cells.df.sparkSession.createDataFrame(raked_table), max_delta


def _rake_distributed(
    cells: Stored, margins: list[str], max_sweeps: int
) -> tuple[DataFrame, float]:
    """Run the same raking iterations as joins, for high-cardinality margins such as web domains."""
    max_delta = 0.0
    expected_tokens = F.sum(F.col("tokens") * _cap_weight("weight"))
    for _ in range(max_sweeps):
        df = cells.df.withColumn("before", F.col("weight"))
        for margin in margins:
            totals_df = df.groupBy(margin).agg(expected_tokens.alias("drawn"))
            scaled_sql = f"least(weight * {margin}_goal / if(drawn > 0, drawn, 1), {_MAX_WEIGHT}D)"
            cells = store(
                lookup(df, totals_df, [margin])
                .withColumn("weight", F.expr(scaled_sql))
                .drop("drawn"),
                change=F.max(F.abs(_cap_weight("weight") - _cap_weight("before"))),
            )
            df = cells.df
        max_delta = cells.metrics["change"] or 0.0
        if max_delta <= _TOLERANCE:
            break
    return cells.df, max_delta
