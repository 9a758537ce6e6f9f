"""Reader for the product catalog JSON file."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.execution import store
from shoplens.functions import json_text
from shoplens.operators.catalog import build_product_catalog
from shoplens.sources.filesystem import literal_path
from shoplens.sources.sinks import BYTE_ORDER_MARK


class UnreadableCatalogError(ValueError):
    """Raised when the catalog file is missing or is not a single JSON object."""


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file of the form ``{"products": [...]}`` as in ``product_catalog``.

    The list is only split here; each entry is then judged alone, so an odd one spoils no other.
    An unreadable catalog raises at once: going on would put every item in the unknown category.
    """
    try:
        text_df = spark.read.text(literal_path(path), wholetext=True)
        text_df = text_df.select(F.ltrim("value", F.lit(BYTE_ORDER_MARK)).alias("text"))
        # String elements are returned unquoted and could be mistaken for JSON objects. With escape
        # sequences masked, a string element cannot contain a quote, which tells the two apart.
        masked_text = F.regexp_replace("text", r"\\.", "_")
        elements = F.arrays_zip(
            _extract_product_entries(F.col("text")).alias("entry"),
            _extract_product_entries(masked_text).alias("outline"),
        )
        entries = store(
            text_df.select(F.posexplode_outer(elements)).selectExpr(
                "pos AS entry_no",
                """if(contains(col.outline, '"'), col.entry, NULL) AS entry""",
            )
        )
    except (PySparkException, Py4JJavaError) as exc:
        raise UnreadableCatalogError(
            f"The product catalog at {path} cannot be read."
        ) from exc
    if not entries.rows:
        raise UnreadableCatalogError(f"The product catalog at {path} is empty.")
    return build_product_catalog(entries.df)


def _extract_product_entries(text: Column) -> Column:
    """Extract the elements of the ``products`` array as unparsed strings."""
    parse_error = F.raise_error(
        "The file is not one JSON object with a list of products."
    )
    return F.coalesce(
        json_text.parse_json_fields(text, "products array<string>"), parse_error
    )["products"]
