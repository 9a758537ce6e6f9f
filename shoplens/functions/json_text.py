"""Strict JSON parsing: a string is valid only if it contains exactly one RFC 8259 value.

Spark's parsers stop after the first value and ignore trailing content. To detect this, the text is
parsed as ``[<text>,<sentinel>]``: the sentinel is the second element only if the text was a single
complete value. This validates and parses each string in one pass.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import with_columns_once

# Key of the sentinel object. It is randomly generated so that input data cannot spoof it.
_SENTINEL_KEY = f"s{secrets.token_hex(8)}"

STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _wrap_with_sentinel(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(f',{{"{_SENTINEL_KEY}":0}}]'))


def _framed(text: Column) -> Column:
    return F.try_parse_json(_wrap_with_sentinel(text))


def _has_sentinel(wrapped: Column) -> Column:
    return F.try_variant_get(wrapped, f"$[1].{_SENTINEL_KEY}", "variant").isNotNull()


def is_invalid_json(text: Column) -> Column:
    """Return true if the text is not exactly one JSON value, and false if it is valid or null."""
    return text.isNotNull() & ~_has_sentinel(_framed(text))


def is_json_object(text: Column) -> Column:
    """Return true if the text is a JSON object, assuming it is valid JSON."""
    return text.rlike(r"\A\s*\{")


def parse_json_fields(text: Column, fields_ddl: str) -> Column:
    """Parse ``fields_ddl`` from a JSON object. Return null for a non-object or a type mismatch.

    Unlike ``with_parsed_json``, this uses a streaming parser, so the text has no size limit and
    may contain duplicate keys, in which case the last value is used.
    """
    # Including the corrupt record column makes Spark reject the whole record on the first mismatch.
    schema = f"struct<pair: array<struct<{fields_ddl}, {_SENTINEL_KEY} int>>, _malformed: string>"
    options = STRICT_OPTIONS | {"columnNameOfCorruptRecord": "_malformed"}
    parsed = F.from_json(
        F.concat(F.lit('{"pair":'), _wrap_with_sentinel(text), F.lit("}")),
        schema,
        options,
    )

    def extract_if_valid(record: Column) -> Column:
        is_valid = (
            F.get(record["pair"], 1)[_SENTINEL_KEY].isNotNull()
            & record["_malformed"].isNull()
        )
        return F.when(is_valid, record["pair"][0])

    # Bind the result to a lambda variable with transform so that the JSON is parsed only once.
    return F.transform(F.array(parsed), extract_if_valid)[0]


def with_parsed_json(df: DataFrame, text: Column, output_column: str) -> DataFrame:
    """Add ``output_column`` with the parsed variant for use with ``field``, or null if invalid."""
    wrapped = F.col("_framed")
    parsed_df = df.withColumn("_framed", _framed(text))
    return with_columns_once(
        parsed_df, {output_column: F.when(_has_sentinel(wrapped), wrapped)}
    ).drop("_framed")


def field(document: Column, key: str, data_type: str) -> Column:
    """Extract a top-level field as ``data_type``. Any part that cannot be cast becomes null."""
    return F.try_variant_get(document, f"$[0].{key}", data_type)


def has_key(document: Column, key: str) -> Column:
    """Return true if the key exists, even if its value is JSON null."""
    return field(document, key, "variant").isNotNull()


def number(document: Column, key: str) -> Column:
    """Extract a JSON number. Uses ``to_json`` because a direct cast would accept "42" and true."""
    return F.to_json(field(document, key, "variant")).try_cast("double")
