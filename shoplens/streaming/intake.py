"""Streaming file ingestion with an audit ledger that accounts for every file and row."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.execution import run_concurrently, store
from shoplens.operators.combining import create_literal_table, union_tables
from shoplens.operators.duplicates import deduplicate
from shoplens.operators.purchases import purchase_facts, find_rejected_purchases
from shoplens.sources.catalog_file import read_catalog
from shoplens.sources.filesystem import FileEntry
from shoplens.sources.growing_table import AppendOnlyTable
from shoplens.sources.user_files import ParquetFiles
from shoplens.sources.versions import publish
from shoplens.streaming.base import ForeachBatchJob, arriving_files, require_row_order
from shoplens.streaming.purchases import PurchaseStream

_REQUIRED_COLUMNS = ("row_order", "id", "purchase_history")
_ROW_SCHEMA = "file_name string, source_file string, row_order bigint, id bigint, purchase_history string"
_SORT_KEYS = {
    "items": "ts",
    "quarantine": "row_order",
    "receipts": "row_order",
    "ledger": "file_name",
}


class FeedIngestion(PurchaseStream, ForeachBatchJob):
    """Ingests ``arriving_files`` into an items table, a quarantine table and a per-file ledger.

    Each file is validated before its rows are used, so it is loaded in full or not at all. Each
    batch commits to all tables atomically, so they are always consistent.
    """

    output_mode = "append"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def items(self) -> DataFrame:
        """Return the item-level facts of the accepted rows, ingested once per ``row_order``."""
        return self._table("items").read().drop("file_name")

    def quarantine(self) -> DataFrame:
        """Return the rows that produced no items, with their file name and rejection ``reason``."""
        return self._table("quarantine").read()

    def result(self) -> DataFrame:
        """Return the ledger: each file's ``status``, ``error`` and row counts by outcome."""
        return self._table("ledger").read()

    def unreadable_files(self) -> DataFrame:
        return (
            self.result()
            .filter("error IS NOT NULL")
            .select("path", "file_name", "error")
        )

    def _table(self, name: str) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, self.table_path, name, _SORT_KEYS[name])

    def _write(self, batch_df: DataFrame, batch_label: str) -> None:
        entries = [FileEntry(path, True, size) for path, size in batch_df.collect()]
        files = ParquetFiles(self.spark, entries, required=_REQUIRED_COLUMNS)
        raw_df = self._rows(files)
        deduped = store(
            deduplicate(raw_df.drop("source_file"), ["row_order"], order_by="file_name")
        )
        new_df = store(self._table("receipts").unseen(deduped.df)).df
        outputs = {
            "items": purchase_facts(
                new_df, self._catalog, self._date_formats, ["file_name"]
            ),
            "quarantine": find_rejected_purchases(
                new_df, self._date_formats, ["file_name"]
            ),
            "receipts": new_df.select("row_order"),
        }
        with publish(self.spark, self.table_path, batch_label) as path:
            write_tasks = (
                partial(self._table(name).add, df, path) for name, df in outputs.items()
            )
            items_df, rejected_df, _ = run_concurrently(self.spark, *write_tasks)
            self._table("ledger").add(
                _build_ledger(files.outcomes, raw_df, items_df, rejected_df), path
            )

    def _rows(self, files: ParquetFiles) -> DataFrame:
        if not files.n_files:
            return create_literal_table(self.spark, [], _ROW_SCHEMA)
        df = files.read(name_column="file_name")
        history = F.col("purchase_history")
        is_struct = dict(df.dtypes)["purchase_history"].startswith("struct")
        return df.select(
            "file_name",
            F.col("source_file").cast("string"),
            require_row_order().cast("bigint").alias("row_order"),
            F.col("id").try_cast("bigint"),
            (F.to_json(history) if is_struct else history.cast("string")).alias(
                "purchase_history"
            ),
        )


def ingest_feed(
    spark: SparkSession,
    input_dir: str,
    catalog_path: str,
    output_dir: str,
    date_formats: Sequence[str] = (),
    interval: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Run ``FeedIngestion`` on a directory, resuming from its checkpoint, and return the ledger."""
    job = FeedIngestion(
        spark, output_dir, read_catalog(spark, catalog_path), date_formats
    )
    job.run(arriving_files(spark, input_dir, files_per_batch), interval)
    return job.result()


def _build_ledger(
    files_df: DataFrame, raw_df: DataFrame, items_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    """Compute per-file counts from the written output. Rows in neither table were redelivered."""
    count_dfs = [
        raw_df.groupBy("file_name").agg(
            F.min("source_file").alias("source_file"), F.count("*").alias("n_rows")
        ),
        rejected_df.groupBy("file_name").agg(F.count("*").alias("n_rejected")),
        items_df.groupBy("file_name").agg(
            F.count_distinct("row_order").alias("n_accepted"),
            F.count("*").alias("n_items"),
        ),
    ]
    union_df = union_tables([files_df, *count_dfs])
    agg_exprs = (F.max(name).alias(name) for name in union_df.drop("file_name").columns)
    return (
        union_df.groupBy("file_name")
        .agg(*agg_exprs)
        .fillna(0)
        .selectExpr(
            "file_name",
            "if(error IS NULL, 'loaded', 'unreadable') AS status",
            "n_rows",
            "n_rows - n_rejected - n_accepted AS n_redelivered",
            *("n_rejected", "n_accepted", "n_items", "source_file", "path", "error"),
        )
    )
