"""Detect benchmark contamination in a corpus with a prefix-filtered set join in pure Spark SQL.

Each window of a benchmark item is a set of shingles. With the set ordered by ascending frequency,
a text containing a fraction t of it must contain one of its first ``size - ceil(t * size) + 1``
shingles (Chaudhuri et al., 2006). Windows must match in full, so the prefix is just the rarest
shingle. Joining only on that shingle keeps common phrases from generating candidates. Length and
positional filters then prune candidates where the window cannot fit (Xiao et al., 2008), and the
remaining candidates are verified word for word.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.execution import Stored, get_broadcast_threshold, store
from shoplens.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_text,
    text_or_empty,
    exclude_documents,
)
from shoplens.operators.combining import lookup

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_FILTER_ROW_BYTES = 24


def benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
    shingle_words: int = 5,
) -> DataFrame:
    """Measure each document's overlap with a benchmark table of ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is ``window_words`` consecutive words of an item, or all words of a shorter item. A document
    word is a hit if it falls within a matched window. ``shingle_words`` only affects performance.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``, ``item_ids``
    (sorted, distinct strings), ``spans`` (the zero-based ``start`` and ``end`` word offsets of each
    match) and ``contaminated`` (true if hits are nonzero and reach ``min_hit_percent`` of words).

    Null and empty texts have no words or windows. Items with a null id produce hits but are omitted
    from ``item_ids``; duplicate items count once. Long texts are not truncated, other columns are
    ignored, and empty ``documents`` produce an empty result.
    """
    item_windows = store(_build_windows(benchmark, window_words))
    window_shingles = store(
        _build_window_shingles(item_windows.df, shingle_words),
        widths=F.collect_set("width"),
    )
    corpus_shingles = _scan_with_bloom_filter(documents, window_shingles)
    occurrences = corpus_shingles.filter("may_be_known")

    candidates = (
        lookup(
            occurrences,
            _select_rarest_shingles(window_shingles.df, occurrences),
            ["shingle"],
            "inner",
        )
        .withColumn("start", F.col("position") - F.col("offset"))
        .filter("length <= n_words AND start BETWEEN 0 AND n_words - length")
    )
    hits = _verify_candidates(candidates, documents, item_windows)

    n_hit = F.coalesce(_covered_length("spans"), F.lit(0))
    return lookup(corpus_shingles.filter("is_first"), hits, DOCUMENT_KEY).select(
        *DOCUMENT_KEY,
        F.col("n_words").cast("bigint"),
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("spans", F.array()).alias("spans"),
        ((n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop rows that ``benchmark_overlap`` flags as contaminated, leaving the rest unchanged."""
    overlap = benchmark_overlap(documents, benchmark, **options)
    return exclude_documents(documents, overlap.filter("contaminated"))


def _extract_words() -> Column:
    text = text_or_empty()
    # translate() is several times slower than lower(), but lower() also changes non-ASCII letters.
    lowercase_text = F.when(
        F.octet_length(text) == F.length(text), F.lower(text)
    ).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.regexp_extract_all(lowercase_text, F.lit(_WORD_PATTERN), 0).alias("words")


def _build_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per distinct ``item_id`` and sliding-window ``passage``."""
    starts_sql = f"sequence(1, greatest(size(words) - {window_words - 1}, 1))"
    passages_sql = f"transform({starts_sql}, at -> concat_ws(' ', slice(words, at, {window_words})))"
    return (
        benchmark.select(F.col("item_id").cast("string"), _extract_words())
        .selectExpr("item_id", f"explode({passages_sql}) AS passage")
        .filter("passage != ''")
        .distinct()
    )


def _shingle_hashes_sql(width: int | str) -> str:
    """Return SQL that hashes up to ``width`` words starting at each position."""
    return f"transform(words, (word, at) -> xxhash64(slice(words, at + 1, {width})))"


def _build_window_shingles(item_windows: DataFrame, shingle_words: int) -> DataFrame:
    """Explode each distinct window into shingles, with their ``offset`` and the window ``length``."""
    return (
        item_windows.select("passage")
        .distinct()
        .selectExpr("passage", "split(passage, ' ') AS words")
        .selectExpr(
            "*",
            "size(words) AS length",
            f"least(size(words), {shingle_words}) AS width",
        )
        .selectExpr(
            "passage",
            "length",
            "width",
            f"posexplode({_shingle_hashes_sql('width')}) AS (offset, shingle)",
        )
        .filter("offset + width <= length")
    )


def _scan_with_bloom_filter(documents: DataFrame, window_shingles: Stored) -> DataFrame:
    """Scan the corpus once for shingles that may occur in the benchmark (``may_be_known``).

    The Bloom filter is capped at the broadcast threshold, so a larger benchmark raises the false
    positive rate but never forces a shuffle of the corpus shingles.
    Each row's first position (``is_first``) is always kept to preserve its ``n_words``.
    """
    max_blocks = get_broadcast_threshold(documents.sparkSession) // _FILTER_ROW_BYTES
    block = F.pmod(
        "shingle", F.lit(max(1, min(window_shingles.rows, max_blocks)))
    ).alias("block")
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shingle >> {shift} & 63))" for shift in (46, 52, 58)
    )
    bloom_filter = window_shingles.df.groupBy(block).agg(
        F.expr(f"bit_or({bitmask_sql}) AS bits")
    )

    widths = window_shingles.metrics["widths"] or [1]
    shingles = (
        select_keyed_text(documents)
        .select(*DOCUMENT_KEY, _extract_words())
        .selectExpr(
            *DOCUMENT_KEY,
            "CAST(size(words) AS BIGINT) AS n_words",
            f"concat({', '.join(map(_shingle_hashes_sql, widths))}) AS shingles",
        )
        .selectExpr(
            *DOCUMENT_KEY, "n_words", "posexplode_outer(shingles) AS (at, shingle)"
        )
    )
    flagged_shingles = (
        shingles.select("*", block)
        .join(F.broadcast(bloom_filter), "block", "left")
        .selectExpr(
            *DOCUMENT_KEY,
            "n_words",
            "shingle",
            "try_mod(at, n_words) AS position",
            "coalesce(at, 0) = 0 AS is_first",
            f"(({bitmask_sql}) & ~bits) = 0 AS may_be_known",
        )
    )
    return store(flagged_shingles.filter("may_be_known OR is_first")).df


def _select_rarest_shingles(
    window_shingles: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """Select each window's least frequent shingle in the corpus, with its offset in the window."""
    frequencies = occurrences.groupBy("shingle").agg(F.count("*").alias("frequency"))
    sort_key = F.struct(F.coalesce("frequency", F.lit(0)), "shingle", "offset")
    return (
        lookup(window_shingles, frequencies, ["shingle"])
        .groupBy("passage", "length")
        .agg(F.min(sort_key).alias("rarest"))
        .select("rarest.shingle", "rarest.offset", "length")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, documents: DataFrame, item_windows: Stored
) -> DataFrame:
    """Extract the text of each candidate span and keep the spans that exactly match a window."""
    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    candidate_spans = candidates.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(span).alias("places")
    )
    passage_sql = (
        "concat_ws(' ', slice(words, span.start + 1, span.end - span.start)) AS passage"
    )
    passages = (
        lookup(select_keyed_text(documents), candidate_spans, DOCUMENT_KEY, "inner")
        .select(*DOCUMENT_KEY, "places", _extract_words())
        .selectExpr(
            *DOCUMENT_KEY,
            f"inline(transform(places, span -> (span AS span, {passage_sql})))",
        )
    )
    return (
        lookup(passages, item_windows, ["passage"], "inner")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sort_array(F.collect_set("span")).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )


def _covered_length(spans_column: str) -> Column:
    """Count the positions covered by an array of sorted, possibly overlapping spans."""
    return F.expr(f"""aggregate(
            {spans_column},
            (0L AS n, 0L AS reach),
            (so_far, span) -> (
                so_far.n + greatest(span.end - greatest(span.start, so_far.reach), 0) AS n,
                greatest(so_far.reach, span.end) AS reach),
            so_far -> so_far.n)""")
