"""A versioned, append-only Parquet table with tiered compaction to keep reads fast."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.execution import store
from shoplens.sources.filesystem import literal_path
from shoplens.sources.versions import count_versions, get_version

_MERGED_SUFFIX = "-merged"
_MERGED_AT_ONCE = 8


class AppendOnlyTable:
    """A table stored in subdirectory ``name`` of each version of ``root``.

    Every version must append to the table. Every 8th version compacts the last 8, every 64th the
    last 64, and so on. Compacted data is sorted by ``sort_key`` so that filters on it skip most
    files. After a million deliveries, a read touches fewer than fifty directories and no row has
    been rewritten more than six times.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, sort_key: str):
        self._spark = spark
        self._root = root
        self._name = name
        self._sort_key = sort_key

    def read(self) -> DataFrame:
        """Read the rows of all published versions."""
        if not (latest_version := count_versions(self._spark, self._root)):
            raise FileNotFoundError(f"No table has been written to {self._root} yet.")
        return self._rows(after=0, upto=latest_version)

    def add(self, rows: DataFrame, version_path: str) -> DataFrame:
        """Write ``rows`` to the pending version and return a DataFrame over the written files.

        ``rows`` is evaluated exactly once, as required for a stateful streaming micro-batch.
        """
        path = f"{version_path}/{self._name}"
        rows.write.parquet(path)
        written_df = self._spark.read.schema(rows.schema).parquet(literal_path(path))
        next_version = 1 + count_versions(self._spark, self._root)
        if _compaction_span(next_version) > 1:
            previous_df = self._rows(
                after=next_version - _compaction_span(next_version),
                upto=next_version - 1,
            )
            previous_df.unionByName(written_df).orderBy(self._sort_key).write.parquet(
                path + _MERGED_SUFFIX
            )
        return written_df

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to those whose ``sort_key`` is not already in the table.

        Only the incoming key range is scanned, and the table is not shuffled unless there are
        many incoming keys.
        """
        if not count_versions(self._spark, self._root):
            return rows
        key = self._sort_key
        incoming_keys = store(
            rows.select(key).distinct(), low=F.min(key), high=F.max(key)
        )
        in_range = F.col(key).between(
            incoming_keys.metrics["low"], incoming_keys.metrics["high"]
        )
        existing_df = (
            self.read()
            .filter(in_range)
            .join(incoming_keys.for_join(), key, "left_semi")
        )
        return rows.join(existing_df, key, "left_anti")

    def _rows(self, after: int, upto: int) -> DataFrame:
        versions = (
            get_version(self._spark, self._root, n)
            for n in _covering_versions(after, upto)
        )
        paths = (
            f"{v.path}/{self._name}{_MERGED_SUFFIX * (_compaction_span(v.number) > 1)}"
            for v in versions
        )
        return self._spark.read.parquet(*map(literal_path, paths))


def _compaction_span(version: int) -> int:
    """Return the number of consecutive versions, ending at ``version``, whose rows it contains."""
    return (
        1
        if version % _MERGED_AT_ONCE
        else _MERGED_AT_ONCE * _compaction_span(version // _MERGED_AT_ONCE)
    )


def _covering_versions(after: int, upto: int) -> Iterator[int]:
    while upto > after:
        yield upto
        upto -= _compaction_span(upto)
