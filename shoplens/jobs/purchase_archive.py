"""Build a month-partitioned archive of purchased items from exports with mixed schemas."""

from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.execution import store, materialize_as_parquet
from shoplens.functions.columns import any_of
from shoplens.functions.dates import period_label
from shoplens.jobs import JobResult
from shoplens.operators.combining import union_tables
from shoplens.operators.purchases import (
    explode_items,
    is_refunded,
    enrich_with_catalog,
    with_purchase_columns,
)
from shoplens.sources.catalog_file import read_catalog
from shoplens.sources.filesystem import literal_path
from shoplens.sources.sinks import write_parquet
from shoplens.sources.user_files import UserFiles, run_on_readable_files
from shoplens.sources.versions import get_current_path, get_latest_version, publish

# Placeholder month for input rows that produce no items.
NO_MONTH = "none"

_ITEM_SCHEMA = (
    "source_file string, row_order bigint, item_pos int, user_id bigint, ts timestamp_ntz, "
    "payment_method string, payment_status string, item_id string, category string, price double, "
    "month string"
)
_TOTALS_KEY = ["source_file", "month"]
_ITEM_COUNTS = ("n_items", "n_users", "n_refunded")
_PRICE_TOLERANCE = 1e-9


class ArchiveMismatchError(RuntimeError):
    """Raised when the written items do not match the input's control totals."""


def archive_purchases(
    spark: SparkSession,
    input_path: str,
    catalog_path: str,
    output_dir: str,
    verify_pages: bool = False,
    date_formats: Sequence[str] = (),
    months: Collection[str] | None = None,
) -> JobResult:
    """Publish items partitioned by month, with control totals per ``source_file`` and ``month``.

    Rows are not cleaned or deduplicated, and the totals cover every input row. If ``months`` is
    given, e.g. ["2024-3"], only those partitions are rebuilt; the others remain in earlier versions,
    which must be retained. Nothing is published unless the written items reconcile with the totals.
    """
    catalog = store(read_catalog(spark, catalog_path))
    rebuild_filter = (
        F.lit(True) if months is None else F.col("month").isin(list(months))
    )

    def build_archive(files: UserFiles) -> JobResult:
        purchases = materialize_as_parquet(
            _purchases_with_month(files.read(), date_formats).filter(rebuild_filter)
        ).df
        dated_purchases = purchases.filter(F.col("month") != NO_MONTH)
        items = enrich_with_catalog(
            explode_items(dated_purchases, carry=_TOTALS_KEY), catalog
        )
        with publish(spark, output_dir) as run_dir:
            files.report_unreadable(run_dir)
            # Rebalance to split skewed months across tasks and avoid small files for sparse ones.
            items.hint("rebalance", "month").write.partitionBy("month").parquet(
                f"{run_dir}/items"
            )
            totals = _compute_control_totals(purchases, items)
            totals = store(
                totals.withColumn("version", F.lit(run_dir.rpartition("/")[2]))
            ).df
            validate_control_totals(_read_items(spark, output_dir, totals), totals)
            if months is not None and get_latest_version(spark, output_dir):
                totals = totals.unionByName(
                    _read_control_totals(spark, output_dir).filter(~rebuild_filter)
                )
            totals = write_parquet(totals, f"{run_dir}/control_totals")
        return JobResult(run_dir, totals.drop("version"))

    return run_on_readable_files(spark, input_path, build_archive, verify_pages)


def read_archive(
    spark: SparkSession, root: str, months: Collection[str] | None = None
) -> DataFrame:
    """Read the archived items, scanning only the partitions for ``months`` if given."""
    totals = _read_control_totals(spark, root)
    selected_totals = (
        totals if months is None else totals.filter(F.col("month").isin(list(months)))
    )
    return _read_items(spark, root, selected_totals)


def validate_control_totals(items: DataFrame, totals: DataFrame) -> None:
    """Raise ``ArchiveMismatchError`` if any file and month does not match its control totals."""
    negated_totals = items.groupBy(*_TOTALS_KEY).agg(
        (-F.count("*")).alias("n_items"),
        (-F.count_distinct("user_id")).alias("n_users"),
        (-F.count_if(is_refunded())).alias("n_refunded"),
        (-F.sum("price")).alias("total_price"),
    )
    has_mismatch = any_of(F.sum(name) != 0 for name in _ITEM_COUNTS) | (
        F.abs(F.sum("total_price"))
        > _PRICE_TOLERANCE * (1 + F.max(F.abs("total_price")))
    )
    reconciliation = (
        union_tables([totals, negated_totals])
        .groupBy(*_TOTALS_KEY)
        .agg(has_mismatch.alias("differs"))
    )
    if mismatch := reconciliation.filter("differs").first():
        raise ArchiveMismatchError(
            f"The items of {mismatch.source_file} in {mismatch.month} do not add up."
        )


def _purchases_with_month(users: DataFrame, date_formats: Sequence[str]) -> DataFrame:
    """Extract the purchase columns and derive ``month`` for each input row."""
    typed_users = users.withColumns(
        {name: F.col(name).cast("bigint") for name in ("row_order", "id")}
    )
    has_items = F.col("ts").isNotNull() & (F.col("n_items") > 0)
    month = period_label("month", F.to_date("ts"))
    return with_purchase_columns(typed_users, date_formats).select(
        *(
            "source_file",
            "row_order",
            "user_id",
            "ts",
            "payment_method",
            "payment_status",
        ),
        "item_ids",
        F.when(has_items, F.col("n_items")).otherwise(0).alias("n_items"),
        F.when(has_items, month).otherwise(NO_MONTH).alias("month"),
    )


def _compute_control_totals(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Compute control totals, counting input rows so the items can be validated independently."""
    counts = purchases.groupBy(*_TOTALS_KEY).agg(
        F.count("*").alias("n_rows"),
        F.sum("n_items").alias("n_items"),
        F.count_distinct(F.when(F.col("n_items") > 0, F.col("user_id"))).alias(
            "n_users"
        ),
        F.sum(F.when(is_refunded(), F.col("n_items")).otherwise(0)).alias("n_refunded"),
        F.lit(0.0).alias("total_price"),
    )
    prices = items.groupBy(*_TOTALS_KEY).agg(F.sum("price").alias("total_price"))
    sums = (
        F.sum(name).alias(name) for name in ("n_rows", *_ITEM_COUNTS, "total_price")
    )
    return union_tables([counts, prices]).groupBy(*_TOTALS_KEY).agg(*sums)


def _read_control_totals(spark: SparkSession, root: str) -> DataFrame:
    """Read the current control totals, which also map each month to its ``version``."""
    return spark.read.parquet(
        literal_path(f"{get_current_path(spark, root)}/control_totals")
    )


def _read_items(spark: SparkSession, root: str, totals: DataFrame) -> DataFrame:
    months_by_path = defaultdict(list)
    partitions = totals.filter("n_items > 0").select("version", "month").distinct()
    for version, month in partitions.collect():
        months_by_path[f"{root}/{version}/items"].append(month)
    version_dfs = [
        spark.read.schema(_ITEM_SCHEMA)
        .option("basePath", base_path)
        .parquet(*(literal_path(f"{base_path}/month={month}") for month in months))
        for base_path, months in months_by_path.items()
    ]
    return union_tables(version_dfs or [spark.createDataFrame([], _ITEM_SCHEMA)])
