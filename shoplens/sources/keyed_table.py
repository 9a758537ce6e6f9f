"""A merge-on-read Parquet table that supports upserts without a full rewrite each time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.execution import store
from shoplens.operators.combining import null_safe_join, union_tables
from shoplens.operators.duplicates import deduplicate
from shoplens.sources.filesystem import create_marker, list_entries, literal_path
from shoplens.sources.growing_table import AppendOnlyTable
from shoplens.sources.versions import (
    Version,
    is_published,
    get_latest_version,
    iter_versions_newest_first,
    publish,
)

_SNAPSHOT, _CHANGES = "snapshot.", "changes."


class MergeOnReadTable:
    """A table with one row per key, stored as a base snapshot plus deltas from later deliveries.

    Each upsert writes only its own rows as a delta. Reads merge the deltas into the snapshot, and
    after ``compact_after`` upserts they are compacted into a new snapshot. ``receipts`` tracks the
    ``row_order`` of every processed input row, provided that every upsert supplies its receipts.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        compact_after: int = 16,
    ):
        self._spark = spark
        self._root = root
        self._keys = list(keys)
        self._compact_after = compact_after
        self.receipts = AppendOnlyTable(spark, root, "receipts", sort_key="row_order")

    def exists(self) -> bool:
        return get_latest_version(self._spark, self._root) is not None

    def _attempts_folder(self, delivery_id: str) -> str:
        return f"{self._root}/_deliveries/{delivery_id}"

    def _has(self, delivery_id: str) -> bool:
        """Return whether this delivery has already been applied."""
        attempts = list_entries(self._spark, self._attempts_folder(delivery_id))
        return any(
            is_published(self._spark, self._root, attempt.name) for attempt in attempts
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed upsert."""
        live_versions = self._live_versions()
        if not live_versions:
            raise FileNotFoundError(f"No table has been written to {self._root} yet.")
        return self._overlay([self._rows(version) for version in live_versions])

    def upsert(
        self,
        df: DataFrame,
        delivery_id: str | None = None,
        receipts: DataFrame | None = None,
    ) -> None:
        """Insert or replace the rows of ``df``, which must have unique keys.

        Passing ``delivery_id`` makes the upsert idempotent. ``receipts`` records the input rows
        that the delivery processed and is committed in the same version as the data.
        """
        if delivery_id and self._has(delivery_id):
            return
        live_versions = self._live_versions()
        version_type = (
            _CHANGES if 0 < len(live_versions) <= self._compact_after else _SNAPSHOT
        )
        if live_versions and version_type == _SNAPSHOT:
            df = self._overlay([*map(self._rows, live_versions), store(df).df])
        with publish(
            self._spark, self._root, version_type + (delivery_id or "unnamed")
        ) as path:
            if delivery_id:
                version_name = path.rpartition("/")[2]
                create_marker(
                    self._spark, f"{self._attempts_folder(delivery_id)}/{version_name}"
                )
            df.write.parquet(f"{path}/rows")
            if receipts is not None:
                self.receipts.add(receipts, path)

    def _live_versions(self) -> list[Version]:
        """Return the latest snapshot and all subsequent deltas, oldest first."""
        versions: list[Version] = []
        for version in iter_versions_newest_first(self._spark, self._root):
            versions.insert(0, version)
            if version.label.startswith(_SNAPSHOT):
                break
        return versions

    def _rows(self, version: Version) -> DataFrame:
        return self._spark.read.parquet(literal_path(f"{version.path}/rows"))

    def _overlay(self, version_dfs: Sequence[DataFrame]) -> DataFrame:
        """Merge a snapshot with its deltas, keeping the latest row for each key.

        The snapshot comes first and is only filtered by an anti join, not deduplicated.
        """
        snapshot_df, *delta_dfs = version_dfs
        if not delta_dfs:
            return snapshot_df
        changes_df = union_tables(
            df.withColumn("_age", F.lit(age))
            for age, df in enumerate(reversed(delta_dfs))
        )
        latest_df = deduplicate(changes_df, self._keys, order_by="_age").drop("_age")
        unchanged_df = null_safe_join(
            snapshot_df, changes_df.select(*self._keys), self._keys, "left_anti"
        )
        return union_tables([unchanged_df, latest_df])
