"""Streaming jobs for purchases: facts, counters, baskets, refund windows and sequence counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.execution import store
from shoplens.operators.baskets import category_baskets
from shoplens.operators.purchases import is_refunded, purchase_facts
from shoplens.operators.sales import purchase_counters
from shoplens.operators.sequences import (
    SEQUENCE_COLUMNS,
    count_incremental_pairs,
    sequential_patterns,
    with_time_bucket,
)
from shoplens.sources.growing_table import AppendOnlyTable
from shoplens.sources.versions import get_current_path, get_latest_version, publish
from shoplens.streaming.base import (
    AppendJob,
    ForeachBatchJob,
    OverwriteJob,
    StreamJob,
    UpsertJob,
    deduplicate_by_row_order,
)


class PurchaseStream(StreamJob):
    """Base class for jobs over purchase items. The catalog is static while the job runs."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: DataFrame,
        date_formats: Sequence[str] = (),
    ):
        super().__init__(spark, folder)
        self._catalog = store(catalog)
        self._date_formats = date_formats

    def all_facts(self, stream_df: DataFrame) -> DataFrame:
        return purchase_facts(stream_df, self._catalog, self._date_formats)

    def new_facts(self, stream_df: DataFrame) -> DataFrame:
        """Return purchase facts after dropping redelivered rows."""
        purchases_df = stream_df.select("row_order", "id", "purchase_history")
        return self.all_facts(deduplicate_by_row_order(purchases_df))


class FactTable(PurchaseStream, AppendJob):
    """Builds the item-level fact table, processing each input row exactly once."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return self.new_facts(stream_df)


class DailyBaskets(PurchaseStream, UpsertJob):
    """Categories per user and day. Late purchases update their day; duplicates have no effect."""

    keys = ("user_id", "day")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return category_baskets(self.all_facts(stream_df))


class PurchaseCounters(PurchaseStream, OverwriteJob):
    """Running counts of total, refunded and high-priced items by calendar period."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return purchase_counters(self.all_facts(stream_df))


class RefundWindows(PurchaseStream, OverwriteJob):
    """Refund rate per category over sliding windows of purchase dates, with a one-day slide.

    State holds only the counts per day and category, which are then summed into windows.
    """

    window_days = 7

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            self.new_facts(stream_df)
            .groupBy(F.to_date("ts").alias("day"), "category")
            .agg(
                F.count("*").alias("items"), F.count_if(is_refunded()).alias("refunded")
            )
        )

    def finish(self, agg_df: DataFrame) -> DataFrame:
        days_before = F.explode(F.sequence(F.lit(0), F.lit(self.window_days - 1)))
        return (
            agg_df.withColumn("days_before", days_before)
            .groupBy(F.date_sub("day", "days_before").alias("window_start"), "category")
            .agg(
                F.sum("items").alias("total_count"),
                F.sum("refunded").alias("refund_count"),
            )
            .withColumn("refund_rate", F.col("refund_count") / F.col("total_count"))
        )


class SequenceCounts(PurchaseStream, ForeachBatchJob):
    """Incremental ``sequential_patterns`` counts that stay exact with late or out-of-order data.

    Each batch appends its items and adds the pairs they form with stored items nearby in time.
    Items are stored in Parquet because one very active account would outgrow per-user state.
    """

    output_mode = "append"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        facts_df = self.new_facts(stream_df.filter("id IS NOT NULL"))
        return with_time_bucket(facts_df.select(*SEQUENCE_COLUMNS))

    @property
    def items(self) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, self.table_path, "items", sort_key="stretch")

    def _write(self, batch_df: DataFrame, batch_label: str) -> None:
        is_first_batch = get_latest_version(self.spark, self.table_path) is None
        with publish(self.spark, self.table_path, batch_label) as path:
            new_items_df = self.items.add(batch_df, path)
            if not is_first_batch:
                counts_df = (
                    count_incremental_pairs(self.items.read(), new_items_df)
                    .unionByName(self.result())
                    .groupBy("antecedent", "consequent")
                    .agg(F.sum("count").alias("count"))
                )
            else:
                counts_df = sequential_patterns(new_items_df)
            counts_df.write.parquet(f"{path}/counts")

    def result(self) -> DataFrame:
        return self.spark.read.parquet(
            f"{get_current_path(self.spark, self.table_path)}/counts"
        )
