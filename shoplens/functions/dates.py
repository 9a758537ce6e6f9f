"""Timezone-naive timestamp and calendar period helpers, independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date with an optional time. A UTC offset is only allowed after a time and is not captured.
_ISO_TIMESTAMP_PATTERN = r"\A((?!0000)\d{4}-\d\d-\d\d(?:\z|[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?))(?:Z|[+-]\d\d:\d\d)?\z"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

GRAINS = ("quarter", "month", "weekday")


def parse_timestamp_ntz(text: Column, fallback_formats: Sequence[str] = ()) -> Column:
    """Parse an ISO date or timestamp, ignoring any UTC offset. Invalid input returns null.

    ``fallback_formats`` are Spark datetime patterns, tried in order on non-ISO strings.
    """
    return F.coalesce(*timestamp_parse_candidates(text, fallback_formats))


def timestamp_parse_candidates(
    text: Column, fallback_formats: Sequence[str]
) -> list[Column]:
    """Return one parse expression per format, ISO first. Each is null unless it fully matches."""

    def try_parse(pattern: str) -> Column:
        # to_timestamp_ntz raises on bad input and has no try_ variant, so validate the text first.
        is_valid = F.year(F.try_to_timestamp(text, F.lit(pattern))).between(1, 9999)
        return F.when(is_valid, F.to_timestamp_ntz(text, F.lit(pattern)))

    iso_ts = F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")
    return [iso_ts, *map(try_parse, fallback_formats)]


def epoch_micros(ts: Column) -> Column:
    """Convert a timezone-naive timestamp to epoch microseconds, treating every day as 24 hours."""
    seconds = (ts - F.expr(_EPOCH)).cast("decimal(18, 6)")
    return (seconds * 1_000_000).cast("bigint")


def from_epoch_nanos(nanos: Column) -> Column:
    """Convert epoch nanoseconds to a timezone-naive timestamp, truncated to microseconds."""
    micros = F.call_function("div", nanos, F.lit(1000))
    return F.expr(_EPOCH) + F.expr("INTERVAL 1 MICROSECOND") * micros


def period_label(grain: str, date_col: Column) -> Column:
    """Format a date as a quarter ('2024-Q1'), month ('2024-3') or weekday ('0' = Monday to '6')."""
    if grain == "quarter":
        return F.concat_ws(
            "-Q", F.year(date_col).cast("string"), F.quarter(date_col).cast("string")
        )
    if grain == "month":
        return F.concat_ws(
            "-", F.year(date_col).cast("string"), F.month(date_col).cast("string")
        )
    if grain == "weekday":
        return F.weekday(date_col).cast("string")
    raise ValueError(f"Unknown grain {grain!r}; choose from {GRAINS}.")


def period_sort_key(label: Column) -> Column:
    """Return a key that sorts labels of the same grain chronologically: '2024-9' < '2024-10'."""
    return F.split(label, "-Q?").cast("array<int>")
