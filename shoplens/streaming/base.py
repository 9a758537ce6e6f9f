"""The streaming file source and base jobs for the three write modes: append, upsert, overwrite.

Purchases arrive up to a year late and rows may be redelivered at any time, so no job sets a
watermark: late data is never dropped, and state is retained indefinitely.
"""

import threading
from abc import ABC, abstractmethod

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from shoplens.domain import FEED_SCHEMA
from shoplens.operators.combining import create_literal_table
from shoplens.session import settings
from shoplens.sources.filesystem import list_entries
from shoplens.sources.footers import extract_failed_file_path, scanned_file_name
from shoplens.sources.growing_table import AppendOnlyTable
from shoplens.sources.keyed_table import MergeOnReadTable
from shoplens.sources.user_files import ParquetFiles
from shoplens.sources.versions import get_current_path, get_latest_version, publish

# State is never evicted and would outgrow the heap, so use the RocksDB state store.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A query copies the session config on startup, so queries must start one at a time.
_START_LOCK = threading.Lock()


def _file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    # The default maxFileAge ignores files more than a week older than the newest file seen.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch,
        pathGlobFilter="*.parquet",
        maxFileAge="36500d",
    )


def require_row_order() -> Column:
    """Return ``row_order``, failing the job on nulls, which would all look like duplicates."""
    return F.coalesce("row_order", F.raise_error("A delivered row has no row_order."))


def read_deliveries(
    spark: SparkSession,
    folder: str,
    schema: str = FEED_SCHEMA,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a streaming DataFrame.

    Files whose names start with '_' or '.' are treated as still being written and are ignored.
    """
    stream_df = (
        _file_stream_reader(spark, files_per_batch).schema(schema).parquet(folder)
    )
    return stream_df.withColumn("row_order", require_row_order())


def arriving_files(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the ``path`` and ``length`` of the ``read_deliveries`` files without opening them."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files_df = _file_stream_reader(spark, files_per_batch).load(
        folder, "binaryFile", schema
    )
    return files_df.select("path", "length")


def deduplicate_by_row_order(df: DataFrame) -> DataFrame:
    """Deduplicate on ``row_order``. Only that key is kept in the state store."""
    return df.dropDuplicates(["row_order"])


class StreamJob(ABC):
    """Base class for a streaming job whose checkpoint and output table share one directory.

    Restarting on the same directory resumes from the checkpoint. A corrupt file fails its batch
    before any of the batch is committed; ``run`` then records the file and retries without it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.table_path = f"{folder}/table"
        self._skipped_path = f"{folder}/unreadable_files"
        self._skipped = AppendOnlyTable(
            spark, self._skipped_path, "files", sort_key="file_name"
        )

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream of user rows into the rows to write."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last committed batch."""

    @abstractmethod
    def _sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the writer's sink for the output table."""

    def start(
        self,
        stream_df: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as '1 minute'.

        Without an interval, the query processes the available files and stops.
        ``state_partitions`` defaults to ``spark.sql.shuffle.partitions`` and cannot be changed
        after the first start. Files listed in ``unreadable_files`` are skipped.
        """
        if get_latest_version(self.spark, self._skipped_path):
            skipped_names = [
                file.file_name for file in self.unreadable_files().toLocalIterator()
            ]
            stream_df = stream_df.filter(~scanned_file_name().isin(skipped_names))
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self._sink(self.transform(stream_df).writeStream)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        overrides = (
            {"spark.sql.shuffle.partitions": state_partitions}
            if state_partitions
            else {}
        )
        with _START_LOCK, settings(self.spark, _STATE_STORE_CONFIG | overrides):
            return writer.start()

    def run(
        self,
        stream_df: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> None:
        """Start the query and await termination, restarting it to skip any corrupt file."""
        while True:
            try:
                self.start(stream_df, interval, state_partitions).awaitTermination()
                return
            except StreamingQueryException as exc:
                path = extract_failed_file_path(exc)
                if not (path and self._set_aside(path)):
                    raise

    def catch_up(
        self, stream_df: DataFrame, state_partitions: int | None = None
    ) -> DataFrame:
        """Process all available input and return the result."""
        self.run(stream_df, state_partitions=state_partitions)
        return self.result()

    def unreadable_files(self) -> DataFrame:
        """Return the ``path``, ``file_name`` and ``error`` of each file the job has skipped."""
        if get_latest_version(self.spark, self._skipped_path):
            return self._skipped.read()
        return create_literal_table(
            self.spark, [], "path string, file_name string, error string"
        )

    def _set_aside(self, path: str) -> bool:
        """Record a file as unreadable. Return False if it is valid or already recorded."""
        files = ParquetFiles(self.spark, list_entries(self.spark, path))
        if files.unreadable.join(
            self.unreadable_files(), "file_name", "left_anti"
        ).isEmpty():
            return False
        with publish(self.spark, self._skipped_path) as version_path:
            self._skipped.add(files.unreadable, version_path)
        return True


class AppendJob(StreamJob):
    """Appends rows with Spark's file sink, whose metadata log guarantees exactly-once writes."""

    def _sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.format("parquet").option("path", self.table_path)

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.table_path)


class ForeachBatchJob(StreamJob):
    """Publishes one table version per micro-batch. Writes are idempotent on batch replay."""

    output_mode: str

    @abstractmethod
    def _write(self, batch_df: DataFrame, batch_label: str) -> None:
        """Publish a version whose label ends with ``batch_label``."""

    def _sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.outputMode(self.output_mode).foreachBatch(self._write_once)

    def _write_once(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_label = f"batch{batch_id}"
        latest_version = get_latest_version(self.spark, self.table_path)
        if latest_version and latest_version.label.endswith(batch_label):
            # Spark only commits a batch's state when it is evaluated, so run a no-op write.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._write(batch_df, batch_label)


class UpsertJob(ForeachBatchJob):
    """Upserts only the keys updated in each batch. For aggregates that grow with the data."""

    output_mode = "update"
    keys: tuple[str, ...]

    def _table(self) -> MergeOnReadTable:
        return MergeOnReadTable(self.spark, self.table_path, self.keys)

    def _write(self, batch_df: DataFrame, batch_label: str) -> None:
        self._table().upsert(batch_df, batch_label)

    def result(self) -> DataFrame:
        return self._table().read()


class OverwriteJob(ForeachBatchJob):
    """Rewrites the full result on every batch. For aggregates bounded by dates and categories."""

    output_mode = "complete"

    def finish(self, agg_df: DataFrame) -> DataFrame:
        """Apply any post-processing that requires the complete aggregate."""
        return agg_df

    def _write(self, batch_df: DataFrame, batch_label: str) -> None:
        with publish(self.spark, self.table_path, batch_label) as path:
            self.finish(batch_df).write.parquet(path)

    def result(self) -> DataFrame:
        return self.spark.read.parquet(get_current_path(self.spark, self.table_path))
