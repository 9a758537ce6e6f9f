"""A persistent, deduplicated user table that is updated incrementally from feed batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.domain import IDENTITY_COLUMNS
from shoplens.execution import store
from shoplens.functions.columns import existing_columns
from shoplens.operators.combining import null_safe_join, union_tables
from shoplens.operators.duplicates import deduplicate
from shoplens.sources.keyed_table import MergeOnReadTable

# Values of the `origin` column. Rows from the initial export sort before all feed rows.
EXPORT_ORIGIN = "user_records"
FEED_ORIGIN = "user_feed"


class UserTable:
    """Stores each user's first record with its ``origin`` and the user's row count, ``n_rows``."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergeOnReadTable(spark, path, IDENTITY_COLUMNS)

    def read(self) -> DataFrame:
        return self._table.read()

    def create(self, users: DataFrame) -> None:
        """Initialize the table from a full export. No-op if it is already initialized."""
        first_records = deduplicate(users, n_rows=F.count("*")).withColumn(
            "origin", F.lit(EXPORT_ORIGIN)
        )
        self._table.upsert(
            first_records, "initial", receipts=users.select("row_order").limit(0)
        )

    def merge(self, batch: DataFrame) -> None:
        """Insert new users from a batch and increment the row counts of existing users.

        Processed feed rows are tracked, so a redelivered row is ignored regardless of when or in
        which batch it arrives. Only affected users are rewritten, and the stored table is scanned
        but not shuffled unless the batch is large.
        """
        existing_users = self.read()
        incoming = store(batch.dropDuplicates(["row_order"])).df
        new_records = store(
            self._table.receipts.unseen(incoming)
            .select(existing_columns(batch, existing_users.columns))
            .withColumns({"n_rows": F.lit(1), "origin": F.lit(FEED_ORIGIN)})
        )
        if not new_records.rows:
            return
        affected_users = null_safe_join(
            existing_users,
            store(new_records.df.select(*IDENTITY_COLUMNS).distinct()).for_join(),
            IDENTITY_COLUMNS,
            "left_semi",
        )
        merged = deduplicate(
            union_tables([affected_users, new_records.df]),
            order_by=F.struct(F.col("origin") == FEED_ORIGIN, "row_order"),
            n_rows=F.sum("n_rows"),
        )
        self._table.upsert(merged, receipts=new_records.df.select("row_order"))
