"""Deterministic hash-based sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(
    df: DataFrame,
    fraction: float = 0.1,
    seed: int = 0,
    keys: Sequence[str] = ("row_order",),
) -> DataFrame:
    """Sample each key with probability ``fraction``, without replacement.

    Rows are selected by a hash of the seed and the key. Unlike ``DataFrame.sample``, this returns
    the same rows regardless of input partitioning or task retries.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"A sample's fraction lies between 0 and 1, not at {fraction}."
        )
    if fraction == 1:
        return df
    return df.filter(F.xxhash64(F.lit(seed), *keys) < int(fraction * 2**64) - 2**63)
