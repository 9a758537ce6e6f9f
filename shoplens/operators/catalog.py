"""The product catalog: one category and price per product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.domain import UNKNOWN
from shoplens.functions import json_text
from shoplens.functions.columns import with_columns_once
from shoplens.operators.duplicates import deduplicate


def build_product_catalog(entries: DataFrame) -> DataFrame:
    """Parse catalog entries (``entry_no``, JSON ``entry``) into ``item_id, category, price``.

    Entries without an id are skipped. Ids are compared as strings, so 7 and "7" are the same
    product, and only the last entry per product is kept. For duplicate JSON keys, the last value
    is used.
    """
    fields = json_text.parse_json_fields(
        F.col("entry"), "id variant, category variant, price variant"
    )
    products = with_columns_once(entries, {"product": fields}).select(
        "entry_no",
        F.col("product.id").try_cast("string").alias("item_id"),
        F.coalesce(F.col("product.category").try_cast("string"), F.lit(UNKNOWN)).alias(
            "category"
        ),
        # Cast via JSON text to reject "42" and true, which a direct cast would accept.
        F.coalesce(F.to_json("product.price").try_cast("double"), F.lit(0.0)).alias(
            "price"
        ),
    )
    valid_products = products.filter("item_id IS NOT NULL")
    return deduplicate(valid_products, ["item_id"], order_by=-F.col("entry_no")).drop(
        "entry_no"
    )
