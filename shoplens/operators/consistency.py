"""Consistency checks for values that are individually valid but conflict with each other."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.domain import IDENTITY_COLUMNS, UNKNOWN
from shoplens.execution import Stored, store
from shoplens.functions.columns import existing_columns, to_name_value_array
from shoplens.functions.dates import parse_timestamp_ntz
from shoplens.operators.cleaning import parse_dates
from shoplens.operators.combining import lookup
from shoplens.operators.histories import History, with_history_fields
from shoplens.operators.purchases import enrich_with_catalog

# Columns that should be constant across all rows with the same user id.
STABLE_COLUMNS = (
    *IDENTITY_COLUMNS,
    "gender",
    "country",
    "phone_number",
    "registration_date",
)

# Relative deviation from the catalog's average price allowed for discounts and surcharges.
PRICE_TOLERANCE = 0.3


def find_conflicting_profiles(
    users: DataFrame, columns: Sequence[str] = STABLE_COLUMNS
) -> DataFrame:
    """Return the distinct value count and mode per user ``id`` and conflicting column.

    Missing values are ignored. Ties for the mode resolve to the lexicographically smallest value.
    """
    columns = existing_columns(users, columns)
    profiles = store(users.filter("id IS NOT NULL").groupBy("id", *columns).count()).df
    # Most users have a single profile, so unpivot only those with more than one.
    multi_profile_ids = (
        profiles.groupBy("id").agg(F.count("*").alias("n")).filter("n > 1").select("id")
    )
    value_counts = (
        lookup(profiles, multi_profile_ids, ["id"], "left_semi")
        .select("id", "count", F.inline(to_name_value_array(profiles, columns)))
        .filter("value IS NOT NULL")
        .groupBy("id", "column_name", "value")
        .agg(F.sum("count").alias("count"))
    )
    return (
        value_counts.groupBy("id", "column_name")
        .agg(
            F.count("*").alias("n_values"),
            F.min_by("value", F.struct(-F.col("count"), "value")).alias("commonest"),
            (F.max("count") / F.sum("count")).alias("commonest_share"),
        )
        .filter("n_values > 1")
    )


def find_inconsistent_purchases(
    users: DataFrame,
    catalog: DataFrame | Stored,
    price_tolerance: float = PRICE_TOLERANCE,
) -> DataFrame:
    """Validate purchases against the catalog and registration date, with one row per ``issue``.

    The high-value selection uses a row's stated category and average price, whereas the purchase
    analyses take both from the catalog. Categories and prices are each compared only if the
    catalog has them for every item, since an unknown item could belong to the stated category.
    """

    def extract_fields(purchase: History) -> dict[str, Column]:
        return {
            "day": F.to_date(parse_timestamp_ntz(purchase.text("purchase_date"))),
            "stated_category": purchase.text("categories"),
            "avg_price": purchase.number("avg_price"),
            "item_ids": purchase.item_ids(),
        }

    purchase_columns = [
        "row_order",
        "id",
        "registration_date",
        "day",
        "stated_category",
        "avg_price",
    ]
    items = (
        with_history_fields(
            parse_dates(users, ["registration_date"]),
            "purchase_history",
            extract_fields,
        )
        .filter("day IS NOT NULL")
        .select(
            *purchase_columns, F.explode(F.array_compact("item_ids")).alias("item_id")
        )
    )
    purchases = (
        enrich_with_catalog(items, catalog)
        .groupBy(*purchase_columns)
        .agg(
            F.bool_and(
                ~F.col("category").isin(F.col("stated_category"), UNKNOWN)
            ).alias("absent"),
            F.when(F.min("price") > 0, F.avg("price")).alias("catalog_price"),
        )
    )
    price_diff = F.abs(F.col("avg_price") - F.col("catalog_price"))
    issue_conditions = {
        "category_not_bought": F.col("absent"),
        "price_differs": price_diff > price_tolerance * F.col("catalog_price"),
        "before_registration": F.col("day") < F.to_date("registration_date"),
    }
    issue_names = F.array(
        *(F.when(condition, name) for name, condition in issue_conditions.items())
    )
    issues = purchases.select("row_order", "id", F.explode(issue_names).alias("issue"))
    return issues.filter("issue IS NOT NULL")
