"""Near-duplicate detection with SimHash (Charikar, 2002), bucketed by Golay-code keys.

A fingerprint is split into two 23-bit segments and one 18-bit segment. If two fingerprints are
within Hamming distance 4, then either a long segment differs in at most one bit, so they share a
nearby codeword, or the short segment is equal. Fingerprints are bucketed by those keys and compared
within each bucket. There are no false negatives, and each bucket emits only enough edges to
preserve connectivity.
"""

import math
import re
from collections.abc import Iterator
from itertools import chain, combinations, islice, repeat, tee

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shoplens.execution import Stored, rows_per_task, register_pickle_by_value, store
from shoplens.llm.arrays import use_small_batches
from shoplens.llm.corpus import DOCUMENT_KEY, select_keyed_text, exclude_documents
from shoplens.llm.golay import (
    INDEX_BITS,
    MAX_NEARBY_CODEWORDS,
    WORD_BITS,
    find_nearby_codewords,
)
from shoplens.operators.combining import lookup
from shoplens.operators.components import connected_components, min_reachable_nodes

register_pickle_by_value(__name__)

_HASH_SEED = 42
# Word splitting and hash bit counting are both done in chunks.
_TEXT_CHUNK_PATTERN = re.compile(rb".{1,65536}\S*", re.S)
_HASHES_PER_CHUNK = 2**15

_SEGMENTS = (range(0, 23), range(23, 46), range(46, 64))
_MAX_HAMMING_DISTANCE = 2 * len(_SEGMENTS) - 1
_ROWS_PER_SUB_BUCKET = 1024


def compute_fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and 64-bit SimHash ``fingerprint``.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A fingerprint bit is set if it is
    set in more than half of the shingles' XXH64 hashes, duplicates included. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text without words has fingerprint 0.
    """
    use_small_batches(documents.sparkSession)

    @F.arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        hashes = (
            _hash_shingles(text.as_py(), shingle_words)
            for text in texts.cast(pa.binary())
        )
        return pa.array(map(_majority_bits, hashes), pa.int64())

    return select_keyed_text(documents).select(
        *DOCUMENT_KEY, simhash_udf("text").alias("fingerprint")
    )


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the output of ``compute_fingerprints`` with a ``component_id`` column added.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest ``doc_id`` in the connected component, or null if all its ids
    are null. Null and empty texts are matched like any others. There is one output row per input
    row. Long texts are not truncated, other columns are ignored, and empty input produces empty
    output.
    """
    return group_fingerprints(
        compute_fingerprints(documents, shingle_words), max_distance
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate documents, keeping the original rows with each component's smallest ``doc_id``."""
    components_df = find_near_duplicates(documents, shingle_words, max_distance)
    return exclude_documents(
        documents, components_df.filter("NOT doc_id <=> component_id")
    )


def group_fingerprints(fingerprints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Add ``component_id`` to a DataFrame with ``doc_id`` and ``fingerprint`` columns."""
    if not 0 <= max_distance <= _MAX_HAMMING_DISTANCE:
        raise ValueError(
            f"The distance must be between 0 and {_MAX_HAMMING_DISTANCE} bits."
        )
    fingerprints = store(fingerprints).df
    distinct_fingerprints = store(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("n")
        )
    )
    labeled_df = _with_component_leader(
        distinct_fingerprints.df,
        _find_similarity_edges(distinct_fingerprints, max_distance),
    )
    duplicates_df = store(
        labeled_df.filter("n > 1 OR is_linked").select("fingerprint", "first", "leader")
    ).df
    min_ids_df = duplicates_df.groupBy("leader").agg(
        F.min("first").alias("component_id")
    )
    components_df = lookup(duplicates_df, min_ids_df, ["leader"]).select(
        "fingerprint", "component_id"
    )
    return lookup(fingerprints, components_df, ["fingerprint"]).withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )


def _hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Hash each word shingle. Takes bytes so that splitting and lowercasing are ASCII-only."""
    width = min(shingle_words, len(text.split(maxsplit=shingle_words)))
    words = chain.from_iterable(
        chunk[0].lower().split() for chunk in _TEXT_CHUNK_PATTERN.finditer(text)
    )
    shingles = zip(
        *(
            islice(word_iter, offset, None)
            for offset, word_iter in enumerate(tee(words, width))
        )
    )
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), "<u8"
    )


def _majority_bits(hashes: np.ndarray) -> int:
    """Return the bits set in more than half of the hashes, as a signed 64-bit integer."""
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view("<i8").item()


def _tables(
    n_fingerprints: int, max_distance: int, rows_per_bucket: int
) -> list[tuple[range, bool, int]]:
    """Return ``(segment, is_decoded, mask)`` per hash table; the masked bits must also be equal.

    It takes two bit errors to break a match on a Golay-decoded segment and one on a raw segment.
    Segments are added until breaking all of them takes more than ``max_distance`` errors. If a
    segment's key space is too small for the corpus, the other bits are split into blocks, all but
    ``max_distance`` of which must be equal, with one table per combination of blocks.
    """
    tables, remaining_errors = [], max_distance
    for segment in _SEGMENTS:
        if remaining_errors < 0:
            break
        is_decoded = remaining_errors > 0
        remaining_errors -= 1 + is_decoded
        n_keys = (
            2**INDEX_BITS / MAX_NEARBY_CODEWORDS if is_decoded else 2 ** len(segment)
        )
        other_bits = [bit for bit in range(64) if bit not in segment]
        n_extra_bits = min(
            math.log2(max(1, n_fingerprints / n_keys / rows_per_bucket)),
            len(other_bits) / 2,
        )
        n_equal_blocks = math.ceil(
            n_extra_bits * max(1, max_distance) / (len(other_bits) - n_extra_bits)
        )
        n_blocks = n_equal_blocks + max_distance
        block_masks = [
            sum(1 << bit for bit in other_bits[i::n_blocks]) for i in range(n_blocks)
        ]
        tables += [
            (segment, is_decoded, sum(masks))
            for masks in combinations(block_masks, n_equal_blocks)
        ]
    return tables


def _assign_buckets(
    distinct_fingerprints: DataFrame, tables: list[tuple[range, bool, int]]
) -> DataFrame:
    """Return one row per ``fingerprint`` and ``bucket`` it belongs to."""

    def generate_bucket_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            for table_id, (segment, is_decoded, mask) in enumerate(tables):
                segment_bits = (fingerprints >> segment.start) & (2 ** len(segment) - 1)
                indices, keys = (
                    find_nearby_codewords(segment_bits)
                    if is_decoded
                    else (slice(None), segment_bits)
                )
                yield pa.record_batch(
                    {
                        "key": keys | (table_id << WORD_BITS),
                        "equal_bits": fingerprints[indices]
                        & np.uint64(mask).astype(np.int64),
                        "fingerprint": fingerprints[indices],
                    }
                )

    return (
        distinct_fingerprints.select("fingerprint")
        .mapInArrow(
            generate_bucket_keys, "key bigint, equal_bits bigint, fingerprint bigint"
        )
        .select(F.xxhash64("key", "equal_bits").alias("bucket"), "fingerprint")
    )


def _find_similarity_edges(
    distinct_fingerprints: Stored, max_distance: int
) -> DataFrame:
    """Return ``src``, ``dst`` edges with the same connected components as the full similarity graph.

    Skewed buckets are split into sub-buckets. Comparing within sub-buckets already connects most of
    a near-duplicate cluster, so only what remains disconnected has to be compared across them.
    """
    sub_bucket_rows = min(
        _ROWS_PER_SUB_BUCKET, rows_per_task(distinct_fingerprints.df.sparkSession)
    )
    bucketed_df = _assign_buckets(
        distinct_fingerprints.df,
        _tables(distinct_fingerprints.rows, max_distance, sub_bucket_rows),
    )
    bucket_sizes = bucketed_df.groupBy("bucket").agg(
        F.ceil(F.count("*") / sub_bucket_rows).alias("parts")
    )
    skewed_buckets = store(bucket_sizes.filter("parts > 2"))
    sized_df = lookup(bucketed_df, skewed_buckets, ["bucket"])
    edges = _compare_within_tiles(
        sized_df.withColumn("tile", _sub_bucket_id("parts")), max_distance
    )
    if not skewed_buckets.rows:
        return edges
    edges = store(edges).df
    skewed_df = _with_component_leader(
        sized_df.filter("parts IS NOT NULL"), edges
    ).drop("parts", "is_linked")
    return edges.union(
        _compare_within_tiles(
            _build_cross_tiles(store(skewed_df).df, sub_bucket_rows), max_distance
        )
    )


def _sub_bucket_id(count_col: str) -> Column:
    return F.pmod(F.xxhash64("bucket", "fingerprint"), F.col(count_col))


def _with_component_leader(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``is_linked`` (the fingerprint has an edge) and ``leader`` (its component's representative)."""
    leaders = connected_components(edges).selectExpr("node AS fingerprint", "leader")
    return lookup(df, leaders, ["fingerprint"]).withColumns(
        {
            "is_linked": F.col("leader").isNotNull(),
            "leader": F.coalesce("leader", "fingerprint"),
        }
    )


def _build_cross_tiles(df: DataFrame, sub_bucket_rows: int) -> DataFrame:
    """Create a ``tile`` per pair of sub-buckets, unless both are in the bucket's largest component."""
    bucket_stats = (
        df.groupBy("bucket", "leader")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr("max_by(leader, (count, leader)) AS largest"),
            F.expr(f"ceil(max(count) / {sub_bucket_rows}) AS core_parts"),
            F.expr(
                f"ceil((sum(count) - max(count)) / {sub_bucket_rows}) AS loose_parts"
            ),
        )
    )
    in_largest = F.col("leader") == F.col("largest")
    n_other_sub_buckets = F.col("loose_parts")
    sub_bucket = F.when(
        in_largest, n_other_sub_buckets + _sub_bucket_id("core_parts")
    ).otherwise(_sub_bucket_id("loose_parts"))
    n_partners = F.when(in_largest, n_other_sub_buckets).otherwise(
        n_other_sub_buckets + F.col("core_parts")
    )
    return (
        lookup(df, bucket_stats.filter(n_other_sub_buckets > 0), ["bucket"], "inner")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .filter(F.col("partner") != sub_bucket)
        .withColumn("tile", F.sort_array(F.array(sub_bucket, "partner")))
    )


def _compare_within_tiles(df: DataFrame, max_distance: int) -> DataFrame:
    """Compare fingerprints pairwise within each bounded-size ``tile`` of a ``bucket``."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                _find_spanning_edges(tile.values.to_numpy(), max_distance)
                for tile in batch["prints"]
            ]
            yield pa.record_batch(list(np.concatenate(edges, axis=1)), ["src", "dst"])

    # Repartition first: a map-side collect_list would not reduce the shuffle size.
    grouped = df.repartition("bucket", "tile").groupBy("bucket", "tile")
    tiles_df = grouped.agg(F.collect_list("fingerprint").alias("prints")).select(
        "prints"
    )
    return tiles_df.filter("size(prints) > 1").mapInArrow(
        find_edges, "src bigint, dst bigint"
    )


def _find_spanning_edges(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Return edges from each fingerprint to the smallest in its local component, without self-loops."""
    fingerprints = np.sort(fingerprints)
    bits = fingerprints.view(np.uint64)
    pair_indices = np.flatnonzero(
        np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    )
    leaders = fingerprints[
        min_reachable_nodes(
            len(fingerprints), np.stack(np.divmod(pair_indices, len(fingerprints)))
        )
    ]
    return np.stack([fingerprints, leaders])[:, fingerprints != leaders]
