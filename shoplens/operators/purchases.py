"""Parse purchases from user rows and build the item-level fact table. All transforms support streaming.

Only ISO dates are parsed, unless ``date_formats`` lists additional Spark datetime patterns.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.domain import REFUND_STATUSES, UNKNOWN
from shoplens.execution import Stored
from shoplens.functions.columns import first_matching_name
from shoplens.functions.dates import parse_timestamp_ntz, timestamp_parse_candidates
from shoplens.operators.combining import lookup
from shoplens.operators.histories import History, with_history_fields

_PAYMENT_COLUMNS = ("payment_method", "payment_status")
_PURCHASE_COLUMNS = ("user_id", "ts", *_PAYMENT_COLUMNS)


def is_refunded() -> Column:
    """Return whether a purchase was refunded. A partial refund applies to all of its items."""
    return F.col("payment_status").isin(*REFUND_STATUSES)


def _count_non_null_ids(item_ids: Column) -> Column:
    return F.coalesce(F.array_size(F.array_compact(item_ids)), F.lit(0))


def with_purchase_columns(
    users: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Add the ``parse_purchases`` columns to every row; ``ts`` is null for rows with no purchase."""

    def extract_fields(purchase: History) -> dict[str, Column]:
        return {
            "ts": parse_timestamp_ntz(purchase.text("purchase_date"), date_formats),
            "payment_method": F.coalesce(
                purchase.text("payment_method"), F.lit(UNKNOWN)
            ),
            "payment_status": F.coalesce(
                purchase.text("payment_status"), F.lit(UNKNOWN)
            ),
            "item_ids": purchase.item_ids(),
        }

    parsed = with_history_fields(
        users, "purchase_history", extract_fields, on_demand=_PAYMENT_COLUMNS
    )
    return parsed.withColumns(
        {"user_id": F.col("id"), "n_items": _count_non_null_ids(F.col("item_ids"))}
    )


def parse_purchases(
    users: DataFrame, date_formats: Sequence[str] = (), carry: Sequence[str] = ()
) -> DataFrame:
    """Parse one typed purchase per user row, dropping rows without a parseable purchase date.

    ``item_ids`` contains a null for each element without an id; ``n_items`` counts the non-null ids.
    ``carry`` lists input columns to pass through to the output.
    """
    return (
        with_purchase_columns(users, date_formats)
        .filter("ts IS NOT NULL")
        .select("row_order", *_PURCHASE_COLUMNS, "n_items", "item_ids", *carry)
    )


def explode_items(purchases: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Explode to one row per non-null item id, keeping duplicates.

    ``item_pos`` is the index in the original array, including null elements.
    """
    return (
        purchases.select("*", F.posexplode("item_ids").alias("item_pos", "item_id"))
        .filter("item_id IS NOT NULL")
        .select(*carry, "row_order", "item_pos", *_PURCHASE_COLUMNS, "item_id")
    )


def enrich_with_catalog(items: DataFrame, catalog: DataFrame | Stored) -> DataFrame:
    """Join ``category`` and ``price`` from the catalog, defaulting to ``UNKNOWN`` and 0 if unmatched."""
    return lookup(items, catalog, ["item_id"]).fillna(
        {"category": UNKNOWN, "price": 0.0}
    )


def purchase_facts(
    users: DataFrame,
    catalog: DataFrame | Stored,
    date_formats: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return one row per purchased item with its buyer, timestamp, payment, category and price."""
    return enrich_with_catalog(
        explode_items(parse_purchases(users, date_formats, carry), carry), catalog
    )


def find_rejected_purchases(
    users: DataFrame, date_formats: Sequence[str] = (), carry: Sequence[str] = ()
) -> DataFrame:
    """Return the user rows that produce no fact rows, with the first matching rejection ``reason``."""

    def extract_fields(purchase: History) -> dict[str, Column]:
        date_text = purchase.text("purchase_date")
        rejection_conditions = {
            "missing": F.col("purchase_history").isNull(),
            "invalid_json": ~purchase.is_readable(),
            "not_object": ~purchase.is_record(),
            "no_date": F.coalesce(date_text, F.lit("")) == "",
            "bad_date": parse_timestamp_ntz(date_text, date_formats).isNull(),
            "no_items": _count_non_null_ids(purchase.item_ids()) == 0,
        }
        return {"reason": first_matching_name(rejection_conditions)}

    return (
        with_history_fields(users, "purchase_history", extract_fields)
        .filter("reason IS NOT NULL")
        .select(*carry, "row_order", "id", "reason", "purchase_history")
    )


def preview_date_parsing(users: DataFrame, formats: Mapping[str, str]) -> DataFrame:
    """Show how each purchase's ``date_text`` parses, to validate formats before using them in a job.

    ``formats`` maps a name to a pattern. ``date_format`` is 'ISO', the name of the first matching
    format, or null. A date is ``ambiguous`` if a later format parses it to a different timestamp.
    """

    def extract_fields(purchase: History) -> dict[str, Column]:
        date_text = purchase.string("purchase_date")
        return {
            "date_text": date_text,
            "readings": F.array(
                *timestamp_parse_candidates(date_text, list(formats.values()))
            ),
            "n_items": _count_non_null_ids(purchase.item_ids()),
        }

    format_matches = {
        name: F.col("readings")[i].isNotNull()
        for i, name in enumerate(["ISO", *formats])
    }
    timestamps = F.array_distinct(F.array_compact("readings"))
    return (
        with_history_fields(users, "purchase_history", extract_fields)
        .filter("date_text IS NOT NULL")
        .select(
            "row_order",
            F.col("id").alias("user_id"),
            "date_text",
            first_matching_name(format_matches).alias("date_format"),
            F.get(timestamps, 0).alias("ts"),
            (F.size(timestamps) > 1).alias("ambiguous"),
            F.when(F.size(timestamps) > 0, F.col("n_items"))
            .otherwise(0)
            .alias("n_items"),
        )
    )
