"""A minimal perfect hash index over corpus digests, stored as one table row per shard.

Each shard is a cascade of bit arrays (Limasset et al., 2017). A digest sets a bit at the first
level where it has no collision, and the rank of that bit is its slot, so n digests fill exactly
n slots. Unindexed digests also map to a slot, so slots store the full digest for verification.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.execution import Stored, register_pickle_by_value, store
from shoplens.llm.arrays import flatten_bytes

register_pickle_by_value(__name__)

_DIGEST_WORDS = 4
_DIGESTS_PER_SHARD = 512
_BITS_PER_DIGEST_AND_LEVEL = 2
_SHARD_SCHEMA = "shard bigint, level_sizes array<bigint>, bits binary, digests binary, winners array<bigint>"


@dataclass(frozen=True)
class DigestIndex:
    """Maps each 32-byte digest to its ``winner``, the id of the canonical document."""

    shards: DataFrame
    n_shards: int

    @classmethod
    def build(cls, canonical_ids: DataFrame) -> "DigestIndex":
        """Build an index from a table with one row per ``digest`` and its ``winner``."""
        entries = store(canonical_ids.select("digest", "winner"))
        n_shards = max(1, math.ceil(entries.rows / _DIGESTS_PER_SHARD))
        by_shard = entries.df.withColumn(
            "shard", _hash_bucket("shard", n_shards)
        ).groupBy("shard")
        return cls(by_shard.applyInArrow(_build_shard, _SHARD_SCHEMA), n_shards)

    def save(self, path: str) -> None:
        self.shards.withColumn("n_shards", F.lit(self.n_shards)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DigestIndex":
        shards = spark.read.parquet(path)
        first_row = shards.select("n_shards").first()
        return cls(shards.drop("n_shards"), first_row.n_shards if first_row else 1)

    def probe(self, digests: Stored) -> DataFrame:
        """Add ``is_member`` and ``winner`` to a table with one row per ``digest``.

        If lookups far outnumber indexed digests, they are salted to spread each shard across tasks.
        """
        n_salts = max(
            1, math.ceil(digests.rows / (self.n_shards * 8 * _DIGESTS_PER_SHARD))
        )
        salted_digests = digests.df.withColumns(
            {
                "shard": _hash_bucket("shard", self.n_shards),
                "way": _hash_bucket("way", n_salts),
            }
        )
        replicated_shards = self.shards.withColumn(
            "way", F.expr(f"explode(sequence(0L, {n_salts - 1}L))")
        )
        output_template = digests.df.selectExpr(
            "*", "false AS is_member", "CAST(NULL AS BIGINT) AS winner"
        )
        return (
            salted_digests.groupBy("shard", "way")
            .cogroup(replicated_shards.groupBy("shard", "way"))
            .applyInArrow(_probe_shard, output_template.schema.toNullable())
        )


def _hash_bucket(seed: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "digest"), F.lit(n_buckets))


def _to_uint64_words(digests: pa.ChunkedArray) -> np.ndarray:
    data, _ = flatten_bytes(digests.combine_chunks())
    return data.view("<u8").reshape(-1, _DIGEST_WORDS)


def _hash_positions(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    """Hash all 256 bits to a bit position, seeded by level and using the SplitMix64 multipliers."""
    hashes = np.full(len(digests), level, np.uint64)
    for word in digests.T:
        hashes = (hashes ^ word) * np.uint64(0xBF58476D1CE4E5B9)
        hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
        hashes ^= hashes >> 31
    return (hashes % size).astype(np.int64)


def _lookup_slots(
    digests: np.ndarray, level_sizes: list[int], bits: np.ndarray
) -> np.ndarray:
    """Return the slot of each digest; unindexed digests map to an arbitrary slot."""
    level_offsets = np.cumsum([0, *level_sizes])
    positions = np.stack(
        [
            level_offsets[i] + _hash_positions(digests, i, n)
            for i, n in enumerate(level_sizes)
        ]
    )
    first_set_bit = positions[bits[positions].argmax(axis=0), np.arange(len(digests))]
    return (np.cumsum(bits, dtype=np.int64)[first_set_bit] - 1).clip(min=0)


def _build_shard(entries: pa.Table) -> pa.Table:
    unassigned = digests = _to_uint64_words(entries["digest"])
    levels = []
    while len(unassigned):
        size = 8 * math.ceil(_BITS_PER_DIGEST_AND_LEVEL * len(unassigned) / 8)
        positions = _hash_positions(unassigned, len(levels), size)
        levels.append(np.bincount(positions, minlength=size) == 1)
        unassigned = unassigned[~levels[-1][positions]]
    level_sizes = [len(level) for level in levels]
    bits = np.concatenate(levels)
    slot_order = np.argsort(_lookup_slots(digests, level_sizes, bits))
    return pa.table(
        {
            "shard": entries["shard"][:1],
            "level_sizes": [level_sizes],
            "bits": [np.packbits(bits).tobytes()],
            "digests": [digests[slot_order].tobytes()],
            "winners": pa.ListArray.from_arrays(
                [0, len(digests)], entries["winner"].take(slot_order).combine_chunks()
            ),
        }
    )


def _probe_shard(asked: pa.Table, shard: pa.Table) -> pa.Table:
    is_member = np.zeros(len(asked), bool)
    canonical_ids = pa.nulls(len(asked), pa.int64())
    if len(asked) and len(shard):
        digests = _to_uint64_words(asked["digest"])
        bits = np.unpackbits(np.frombuffer(shard["bits"][0].as_py(), np.uint8))
        slots = _lookup_slots(digests, shard["level_sizes"][0].as_py(), bits)
        is_member = (_to_uint64_words(shard["digests"])[slots] == digests).all(axis=1)
        canonical_ids = shard["winners"][0].values.take(
            pa.array(slots, mask=~is_member)
        )
    return (
        asked.drop_columns(["shard", "way"])
        .append_column("is_member", pa.array(is_member))
        .append_column("winner", canonical_ids)
    )
