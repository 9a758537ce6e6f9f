"""Apply catalog changes to stored items and counters without rereading the user files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.execution import store, materialize_as_parquet
from shoplens.jobs import JobResult
from shoplens.operators.combining import union_tables
from shoplens.operators.purchases import enrich_with_catalog
from shoplens.operators.sales import COUNTER_KEY, build_counter_keys, purchase_counters
from shoplens.sources.catalog_file import read_catalog
from shoplens.sources.filesystem import literal_path
from shoplens.sources.sinks import write_parquet
from shoplens.sources.versions import get_current_path, publish

_CATALOG_COLUMNS = ("category", "price")


class ItemStore:
    """Versioned store of purchased items and their counters, updated together atomically."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self._spark = spark
        self._tables = f"{store_dir}/tables"
        self._comparisons = f"{store_dir}/comparisons"

    def items(self) -> DataFrame:
        return self._read("items")

    def counters(self) -> DataFrame:
        return self._read("counters")

    def create(self, facts: DataFrame) -> None:
        """Initialize the store from ``facts``, replacing any existing data."""
        with publish(self._spark, self._tables) as version_dir:
            items = write_parquet(facts, f"{version_dir}/items")
            purchase_counters(items).write.parquet(f"{version_dir}/counters")

    def revise(self, catalog: DataFrame) -> JobResult:
        """Update each item's category and price from ``catalog`` and publish a counter comparison.

        The comparison has each counter's ``count_before`` and ``count_after``, plus the number of
        items removed from and added to it. Only changed items are recounted. If nothing changed,
        e.g. when the same catalog is applied twice, the tables are not rewritten.
        """
        stored_df = (
            self.items()
            .withColumn("old", F.struct(*_CATALOG_COLUMNS))
            .drop(*_CATALOG_COLUMNS)
        )
        revised_df = enrich_with_catalog(stored_df, store(catalog))
        changed_items = materialize_as_parquet(
            revised_df.filter(F.col("old") != F.struct(*_CATALOG_COLUMNS))
        )
        with publish(self._spark, self._comparisons) as run_dir:
            comparison = write_parquet(
                _compare_counters(self.counters(), changed_items.df), run_dir
            )
            if changed_items.rows:
                counters = comparison.selectExpr(*COUNTER_KEY, "count_after AS count")
                with publish(self._spark, self._tables) as version_dir:
                    revised_df.drop("old").write.parquet(f"{version_dir}/items")
                    counters.filter("count > 0").write.parquet(
                        f"{version_dir}/counters"
                    )
        return JobResult(run_dir, comparison)

    def _read(self, table_name: str) -> DataFrame:
        version_dir = get_current_path(self._spark, self._tables)
        return self._spark.read.parquet(literal_path(f"{version_dir}/{table_name}"))


def revise_catalog(spark: SparkSession, store_dir: str, catalog_path: str) -> JobResult:
    """Apply a catalog file to an ``ItemStore``. An unreadable file raises before any write."""
    return ItemStore(spark, store_dir).revise(read_catalog(spark, catalog_path))


def _compare_counters(counters: DataFrame, changed_items: DataFrame) -> DataFrame:
    deltas = (
        changed_items.withColumn("after", build_counter_keys())
        .withColumns({name: F.col("old")[name] for name in _CATALOG_COLUMNS})
        .select(F.inline(F.arrays_zip(build_counter_keys().alias("before"), "after")))
        .filter("before != after")
        .selectExpr(
            "stack(2, before, 1L, 0L, after, 0L, 1L) AS (key, n_left, n_entered)"
        )
        .filter("key.label IS NOT NULL")
        .select("key.*", "n_left", "n_entered")
    )
    count_before, n_removed, n_added = (
        F.coalesce(F.sum(name), F.lit(0)) for name in ("count", "n_left", "n_entered")
    )
    return (
        union_tables([counters, deltas])
        .groupBy(*COUNTER_KEY)
        .agg(
            count_before.alias("count_before"),
            (count_before - n_removed + n_added).alias("count_after"),
            n_removed.alias("n_left"),
            n_added.alias("n_entered"),
        )
    )
