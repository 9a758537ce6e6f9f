"""Sort-merge range join that matches keys to their prefixes.

In sorted order, the keys that start with a given prefix form an interval, and any two such
intervals are either disjoint or nested. A single pass with a stack of open intervals therefore
finds all prefixes of every key. The keys are split into balanced range partitions, and each prefix
is replicated to every partition it overlaps.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from shoplens.execution import (
    Stored,
    register_pickle_by_value,
    store,
    estimate_task_count,
)
from shoplens.llm.corpus import draw

register_pickle_by_value(__name__)

_SAMPLES_PER_PARTITION = 30
# Any string is a valid partition bound, so long sampled keys can be truncated.
_MAX_BOUND_CHARS = 200


def join_matching_prefixes(df: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Replace each row's ``key`` with the ``labels`` of its matching prefixes, shortest first.

    ``prefixes`` must have non-null ``key`` and ``label`` columns, and the keys in ``df`` must also
    be non-null. Neither side has to be small. Rows that share a key are salted on their other
    columns to spread them across partitions.
    """
    payload_schema = df.drop("key").schema.toNullable()
    payload_cols = list(payload_schema.names)
    combined = store(
        df.withColumn("tiebreak", draw("tiebreak", *df.columns)).unionByName(
            prefixes.withColumn("tiebreak", F.lit(-1.0)), allowMissingColumns=True
        )
    )
    bounds = _sample_partition_bounds(combined)

    def assign_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def get_partition_ids(key: str, tiebreak: float) -> range:
            first = last = bisect_left(bounds, (key, tiebreak))
            if tiebreak < 0:
                last = bisect_right(bounds, key, key=lambda bound: bound[0][: len(key)])
            return range(first, last + 1)

        for batch in batches:
            ranges = map(
                get_partition_ids,
                batch["key"].to_pylist(),
                batch["tiebreak"].to_pylist(),
            )
            yield batch.append_column(
                "slices", pa.array(map(list, ranges), pa.list_(pa.int32()))
            )

    def match_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack: list[tuple[str, object]] = []
        for batch in batches:
            matches = []
            for key, label in zip(batch["key"].to_pylist(), batch["label"].to_pylist()):
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if label is None:
                    matches.append([prefix_label for _, prefix_label in stack])
                else:
                    stack.append((key, label))
            labels = pa.array(matches, pa.list_(batch["label"].type))
            payload_batch = batch.filter(batch["label"].is_null()).select(payload_cols)
            yield payload_batch.append_column("labels", labels)

    assigned_schema = combined.df.schema.toNullable().add(
        "slices", ArrayType(IntegerType())
    )
    return (
        combined.df.mapInArrow(assign_partitions, assigned_schema)
        .select("*", F.explode("slices").alias("slice"))
        .drop("slices")
        .repartitionById(len(bounds) + 1, "slice")
        .sortWithinPartitions("key", "tiebreak")
        .mapInArrow(
            match_prefixes,
            payload_schema.add(
                "labels", ArrayType(combined.df.schema["label"].dataType)
            ),
        )
    )


def _sample_partition_bounds(stored: Stored) -> list[tuple[str, float]]:
    """Estimate range partition bounds from a deterministic sample of fixed size per partition.

    The bounds only affect load balancing, not the join result.
    """
    spark = stored.df.sparkSession
    n_partitions = max(
        estimate_task_count(spark, stored.rows), spark.sparkContext.defaultParallelism
    )
    is_sampled = (
        draw("bounds", "key", "tiebreak") * stored.rows
        < n_partitions * _SAMPLES_PER_PARTITION
    )
    sample_df = stored.df.filter(is_sampled).select(
        F.left("key", F.lit(_MAX_BOUND_CHARS)), "tiebreak"
    )
    sample = sorted(map(tuple, sample_df.distinct().collect()))
    step = max(1, len(sample) // n_partitions)
    return sample[step::step][: n_partitions - 1]
