"""Extract fields from login and purchase histories stored as JSON strings or structs."""

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NumericType, StringType, StructType

from shoplens.domain import LOGIN_MEASURES
from shoplens.functions import json_text
from shoplens.functions.columns import as_double, with_columns_once

_PARSED_JSON_COLUMN = "_document"


class JsonHistory:
    """Field accessor for a history stored as a JSON string. Malformed JSON yields null fields."""

    def __init__(self, raw_json: Column, parsed_json: Column):
        self._cell = raw_json
        self._document = parsed_json

    def is_readable(self) -> Column:
        return self._document.isNotNull()

    def is_record(self) -> Column:
        return self.is_readable() & json_text.is_json_object(self._cell)

    def text(self, key: str) -> Column:
        return json_text.field(self._document, key, "string")

    def string(self, key: str) -> Column:
        """Like ``text``, but return null for numbers and other non-string values."""
        json_value = F.to_json(json_text.field(self._document, key, "variant"))
        return F.when(json_value.startswith('"'), self.text(key))

    def number(self, key: str) -> Column:
        return json_text.number(self._document, key)

    def item_ids(self) -> Column:
        """Return the id of each element of ``items``, with null for elements that have none."""
        return json_text.field(self._document, "items", "array<struct<id: string>>")[
            "id"
        ]

    def item_count(self) -> Column:
        """Return the length of ``items``: 0 if the key is missing, null if it is not an array."""
        # Only the length is needed, and boolean is the cheapest element type to cast to.
        length = F.array_size(
            json_text.field(self._document, "items", "array<boolean>")
        )
        is_missing = self.is_record() & ~json_text.has_key(self._document, "items")
        return F.coalesce(length, F.when(is_missing, 0))


class StructHistory:
    """Field accessor for a history stored as a struct, with the semantics of ``JsonHistory``."""

    def __init__(self, struct_col: Column, schema: StructType):
        self._cell = struct_col
        self._types = {field.name: field.dataType for field in schema}

    def _field(self, key: str, expected_type: type, target_type: str) -> Column:
        value = (
            self._cell[key]
            if isinstance(self._types.get(key), expected_type)
            else F.lit(None)
        )
        return value.cast(target_type)

    def is_readable(self) -> Column:
        return self._cell.isNotNull()

    def is_record(self) -> Column:
        return self._cell.isNotNull()

    def text(self, key: str) -> Column:
        return self._field(key, DataType, "string")

    def string(self, key: str) -> Column:
        return self._field(key, StringType, "string")

    def number(self, key: str) -> Column:
        return F.nanvl(self._field(key, NumericType, "double"), F.lit(None))

    def item_ids(self) -> Column:
        element_type = getattr(self._types.get("items"), "elementType", None)
        has_ids = isinstance(element_type, StructType) and "id" in element_type.names
        return (self._cell["items"]["id"] if has_ids else F.lit(None)).cast(
            "array<string>"
        )

    def item_count(self) -> Column:
        if "items" not in self._types:
            return F.when(self.is_record(), 0)
        if isinstance(self._types["items"], ArrayType):
            return F.array_size(self._cell["items"])
        return F.lit(None).cast("int")


History = JsonHistory | StructHistory


def with_history_fields(
    users: DataFrame,
    source: str,
    select_fields: Callable[[History], Mapping[str, Column]],
    on_demand: Collection[str] = (),
) -> DataFrame:
    """Parse the history column ``source`` once and add the columns returned by ``select_fields``.

    Each field is extracted exactly once, except those in ``on_demand``: Catalyst prunes them if
    they are unused, and filters on them run before the other fields are extracted.
    """
    source_col = F.col(source)
    source_type = users.schema[source].dataType
    if isinstance(source_type, StructType):
        history = StructHistory(source_col, source_type)
    else:
        history = JsonHistory(source_col.cast("string"), F.col(_PARSED_JSON_COLUMN))
        users = json_text.with_parsed_json(
            users, source_col.cast("string"), _PARSED_JSON_COLUMN
        )
    fields = dict(select_fields(history))
    lazy_fields = {name: fields.pop(name) for name in on_demand}
    return with_columns_once(users.withColumns(lazy_fields), fields).drop(
        _PARSED_JSON_COLUMN
    )


def extract_login_features(users: DataFrame, keep_source: bool = False) -> DataFrame:
    """Replace ``login_history`` with ``avg_session_duration`` and ``login_count``.

    Missing or non-numeric measures become null. If there is no ``login_history`` column, the
    input is returned unchanged.
    """
    if "login_history" not in users.columns:
        return users
    features = with_history_fields(
        users,
        "login_history",
        lambda login: {name: login.number(name) for name in LOGIN_MEASURES},
    )
    return features if keep_source else features.drop("login_history")


def extract_purchase_features(users: DataFrame, keep_source: bool = False) -> DataFrame:
    """Replace ``purchase_history`` with its category label, item count and average price.

    All three are null if the history is not a record or its ``items`` is not an array. If there
    is no ``purchase_history`` column, the input is returned unchanged.
    """
    if "purchase_history" not in users.columns:
        return users
    features = with_history_fields(
        users,
        "purchase_history",
        lambda purchase: {
            "purchase_category": purchase.text("categories"),
            "purchase_items_count": purchase.item_count(),
            "avg_price": purchase.number("avg_price"),
        },
        on_demand=["purchase_category"],
    )
    is_valid = F.col("purchase_items_count").isNotNull()
    features = features.withColumns(
        {
            name: F.when(is_valid, F.col(name))
            for name in ("purchase_category", "avg_price")
        }
    )
    return features if keep_source else features.drop("purchase_history")


def extract_value_measures(users: DataFrame) -> DataFrame:
    """Flatten both histories. Together with ``income``, this yields the five value measures."""
    return extract_purchase_features(extract_login_features(users))


def extract_normalized_measures(users: DataFrame) -> DataFrame:
    """Extract value measures with age and income as doubles, so any schemas can be unioned."""
    double_columns = {
        name: as_double(name) for name in ("age", "income") if name in users.columns
    }
    return extract_value_measures(users.withColumns(double_columns))
