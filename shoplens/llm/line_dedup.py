"""Exact and near-duplicate line removal in pure Spark SQL.

Two lines within edit distance k share a variant formed by at most k deletions from each (Mor and
Fraenkel, 1982). Here a variant also marks each edit position, and a marker may replace nothing to
represent a deletion in the other line. All lines that share a variant are thus within distance k of
one another, so each is compared only with the earliest, which avoids enumerating pairs.

A line has about twice as many one-edit variants as characters, and almost all are unique to it. A
variant can only be shared if the context around its edit is too. Candidates are therefore pruned by
masking halves, then blocks, and character-level variants are generated only for blocks whose
context occurs more than once. This pruning causes no false negatives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.execution import store
from shoplens.llm.corpus import DOCUMENT_KEY, select_keyed_text
from shoplens.operators.combining import lookup

_LINE_KEY = [*DOCUMENT_KEY, "line_no"]

# Lines never contain a newline, so it is safe to use as the edit marker.
_LINE_DELIMITER_SQL = r"'\n'"

# Near-duplicates are compared at the shorter line's length, so each line is hashed at its own
# length (``extra`` = 0) and at one character less (``extra`` = 1). The edit may be in either half.
_HALVES = [(extra, half) for extra in (0, 1) for half in (0, 1)]


def deduplicate_lines(documents: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove each line that is within ``max_edits`` character edits of any earlier line.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls first), then by line number. The
    earlier line may be in the same document, and may itself be removed. Whitespace-only lines are
    always kept. With ``max_edits`` above 1, all variants are joined without pruning, which is only
    practical for short lines.

    Returns one row per input row: ``doc_id``, ``text_hash``, the remaining ``text``, ``n_lines``
    and ``removed_lines`` (zero-based line numbers). Null text is treated as empty and has no lines.
    Rows with the same id and text count as one document; rows that share only the id are ordered by
    ``text_hash``. Long lines are not truncated, other columns are ignored, and empty input yields
    an empty result.
    """
    if max_edits < 0:
        raise ValueError("The number of edits cannot be negative.")
    context_hashes_sql = ", ".join(
        _context_hash_sql(*_half_bounds_sql(*half_spec)) for half_spec in _HALVES
    )
    lines = store(
        select_keyed_text(documents)
        .selectExpr(*DOCUMENT_KEY, r"posexplode(split(text, '\n')) AS (line_no, line)")
        .filter(F.col("line").rlike(r"\S"))
        .withColumn("n_chars", F.length("line"))
        .select(
            F.struct(*_LINE_KEY).alias("place"),
            F.expr("unhex(left(sha2(line, 256), 32)) AS digest"),
            F.expr(f"array({context_hashes_sql}) AS halves"),
        )
    ).df
    by_digest = lines.groupBy("digest", "halves")
    distinct_lines = store(
        by_digest.agg(F.min("place").alias("place"), F.count("*").alias("n"))
    ).df
    duplicate_digests = distinct_lines.filter("n > 1").selectExpr(
        "digest", "place AS earliest"
    )
    duplicates = (
        lookup(lines, duplicate_digests, ["digest"], "inner")
        .filter("place > earliest")
        .select("place.*")
    )
    if max_edits == 1:
        duplicates = duplicates.union(
            _find_near_duplicate_lines(
                _find_candidate_blocks(distinct_lines, documents), max_edits
            )
        )
    elif max_edits > 1:
        full_lines = _with_line_text(distinct_lines.select("place"), documents)
        candidates = full_lines.selectExpr(
            "place", "0L AS surroundings", "line AS piece", "0 AS extra"
        )
        duplicates = duplicates.union(_find_near_duplicate_lines(candidates, max_edits))

    removed_by_doc = duplicates.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set("line_no")).alias("removed")
    )
    retained_lines_sql = "array_except(sequence(0, size(lines) - 1), removed)"
    return (
        lookup(select_keyed_text(documents), removed_by_doc, DOCUMENT_KEY)
        .selectExpr("*", r"split(text, '\n') AS lines")
        .selectExpr(
            *DOCUMENT_KEY,
            rf"coalesce(array_join(transform({retained_lines_sql}, no -> lines[no]), '\n'), text) AS text",
            "if(text = '', 0L, size(lines)) AS n_lines",
            "coalesce(removed, array()) AS removed_lines",
        )
    )


def _half_bounds_sql(extra: int | str, half: int | str) -> tuple[str, str, str]:
    """Return SQL for a line's comparison length and the start and end offsets of one half."""
    size = f"(n_chars - {extra})"
    return size, f"({half} * {size} DIV 2)", f"(({half} + 1) * {size} DIV 2)"


def _context_hash_sql(size: str, start: str, end: str) -> str:
    """Return SQL that hashes a line's first ``start`` and last ``size - end`` characters."""
    return (
        f"xxhash64({size}, {start}, left(line, {start}), right(line, {size} - {end}))"
    )


def _filter_shared_contexts(candidates: DataFrame) -> DataFrame:
    """Keep rows whose context hash (``surroundings``) repeats, at least once with ``extra`` = 0."""
    groups = candidates.groupBy("surroundings").agg(
        F.expr("count(*) > 1 AND min(extra) = 0 AS shared")
    )
    return lookup(
        candidates,
        groups.filter("shared").drop("shared"),
        ["surroundings"],
        "left_semi",
    )


def _with_line_text(rows: DataFrame, documents: DataFrame) -> DataFrame:
    """Add the ``line`` text for each row's line key (``place``), splitting each document once."""
    rows_by_doc = rows.groupBy(*(f"place.{name}" for name in DOCUMENT_KEY)).agg(
        F.collect_list(F.struct(*rows.columns)).alias("wanted")
    )
    return (
        lookup(select_keyed_text(documents), rows_by_doc, DOCUMENT_KEY, "inner")
        .selectExpr("wanted", r"explode(array(split(text, '\n'))) AS lines")
        .selectExpr(
            "inline(transform(wanted, it -> (it AS it, lines[it.place.line_no] AS line)))"
        )
        .select("it.*", "line")
    )


def _find_candidate_blocks(
    distinct_lines: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return each block (``piece``) whose surrounding prefix and suffix match another line."""
    halves = distinct_lines.selectExpr(
        "place", "posexplode(halves) AS (choice, surroundings)"
    )
    halves = halves.selectExpr(
        "place",
        "surroundings",
        "CAST(choice DIV 2 AS INT) AS extra",
        "choice % 2 AS half",
    )
    size, start, end = _half_bounds_sql("extra", "half")
    block_end = "least(at + step, end)"
    block_sql = f"""(
        {_context_hash_sql("size", "at", block_end)} AS surroundings,
        substr(line, at + 1, {block_end} - at + extra) AS piece)"""
    blocks = (
        _with_line_text(_filter_shared_contexts(halves).drop("surroundings"), documents)
        .withColumn("n_chars", F.length("line"))
        .selectExpr("*", f"{size} AS size", f"{start} AS start", f"{end} AS end")
        .withColumn("step", F.expr("ceil(sqrt(size + 1))"))
        .selectExpr(
            "place",
            "extra",
            f"inline(transform(sequence(start, greatest(end - 1, start), step), at -> {block_sql}))",
        )
    )
    return _filter_shared_contexts(store(blocks).df)


def _find_near_duplicate_lines(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return line keys for blocks within ``max_edits`` of an earlier block in the same context."""
    variants = candidates.withColumn("variant", F.col("piece"))
    for _ in range(max_edits):
        variants = (
            variants.selectExpr("*", "explode(sequence(extra, 1)) AS n_deleted")
            .selectExpr("*", "explode(sequence(1, length(variant) + 1)) AS at")
            .filter("at + n_deleted <= length(variant) + 1")
            .selectExpr(
                *candidates.columns,
                f"overlay(variant, {_LINE_DELIMITER_SQL}, at, n_deleted) AS variant",
            )
        )
    hashed_variants = variants.selectExpr(
        "xxhash64(surroundings, variant) AS variant", "place", "piece"
    )
    first_occurrences = (
        hashed_variants.groupBy("variant")
        .agg(
            F.min(F.struct("place", "piece")).alias("earliest"), F.count("*").alias("n")
        )
        .filter("n > 1")
        .drop("n")
    )
    return (
        lookup(hashed_variants, first_occurrences, ["variant"], "inner")
        .filter(
            f"place > earliest.place AND levenshtein(piece, earliest.piece) <= {max_edits}"
        )
        .select("place.*")
    )
