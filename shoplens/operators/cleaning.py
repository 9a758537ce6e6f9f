"""Clean a user table and audit every change.

Each step is a standalone operator; ``Cleaning`` chains them. Steps skip absent columns.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from shoplens.domain import (
    DATE_COLUMNS,
    HISTORY_COLUMNS,
    IDENTITY_COLUMNS,
    LINEAGE_COLUMNS,
    REQUIRED_COLUMNS,
    MAX_MISSING_RATIO,
)
from shoplens.execution import materialize_as_parquet
from shoplens.functions.columns import (
    any_of,
    as_double,
    column,
    first_matching_name,
    is_missing,
    numeric_columns,
    existing_columns,
)
from shoplens.functions.dates import parse_timestamp_ntz
from shoplens.functions.ratios import percent
from shoplens.operators.duplicates import deduplicate
from shoplens.operators.quality import (
    OUTLIER_COLUMNS,
    data_columns,
    fails_any,
    missing_value_checks,
)
from shoplens.operators.quantiles import Fences, compute_outlier_fences

_TIME_TYPES = (DateType, TimestampType, TimestampNTZType)
_NO_FENCES = Fences(None, None)


def _missing_counts(users: DataFrame) -> Column:
    counts = (F.count_if(is_missing(users, name)) for name in data_columns(users))
    return F.array(*counts).cast("array<bigint>")


def _find_sparse_columns(
    users: DataFrame,
    missing_counts: Sequence[int],
    n_rows: int,
    max_missing_ratio: float,
) -> dict[str, int]:
    return {
        name: n
        for name, n in zip(data_columns(users), missing_counts)
        if n and n / n_rows > max_missing_ratio
    }


def drop_sparse_columns(
    users: DataFrame, max_missing_ratio: float = MAX_MISSING_RATIO
) -> DataFrame:
    """Drop columns whose missing-value ratio is strictly greater than ``max_missing_ratio``."""
    missing_counts, n_rows = users.agg(_missing_counts(users), F.count("*")).first()
    return users.drop(
        *_find_sparse_columns(users, missing_counts, n_rows, max_missing_ratio)
    )


def drop_incomplete_rows(
    users: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Drop rows that are missing a required value. Malformed JSON does not count as missing."""
    return users.filter(~fails_any(missing_value_checks(users, required)))


def parse_dates(
    users: DataFrame,
    columns: Sequence[str] = DATE_COLUMNS,
    other_formats: Sequence[str] = (),
) -> DataFrame:
    """Parse date columns as ``timestamp_ntz``. Invalid values become null; their rows are kept."""

    def parse_column(name: str) -> Column:
        if isinstance(users.schema[name].dataType, _TIME_TYPES):
            return column(name).cast("timestamp_ntz")
        return parse_timestamp_ntz(column(name).cast("string"), other_formats)

    return users.withColumns(
        {name: parse_column(name) for name in existing_columns(users, columns)}
    )


def null_outliers(
    users: DataFrame, name: str = "age", fences: Fences | None = None
) -> DataFrame:
    """Set values outside ``fences`` to null. By default, fences are computed from the column."""
    if not numeric_columns(users, [name]):
        return users
    fences = fences or compute_outlier_fences(users, [name])[name]
    return users.withColumn(
        name, F.when(~fences.excludes(as_double(name)), column(name))
    )


def drop_outlier_rows(
    users: DataFrame, name: str = "income", fences: Fences | None = None
) -> DataFrame:
    """Drop rows with a value outside ``fences``. By default, fences are computed from the column."""
    if not numeric_columns(users, [name]):
        return users
    fences = fences or compute_outlier_fences(users, [name])[name]
    return users.filter(~fences.excludes(as_double(name)))


def prune_for_cleaning(
    users: DataFrame,
    columns: Sequence[str],
    presence_columns: Sequence[str] = HISTORY_COLUMNS,
) -> DataFrame:
    """Select the minimum that ``Cleaning`` must shuffle to filter rows and clean ``columns``.

    Catalyst cannot prune these columns itself, because ``Cleaning`` measures every column's
    missing ratio. Any of ``presence_columns`` not in ``columns`` is reduced to a presence flag
    (true or null); other unneeded columns are dropped.
    """
    retained_columns = {"row_order", *IDENTITY_COLUMNS, "income", *columns}
    return users.select(
        *(
            (
                column(name)
                if name in retained_columns
                else F.when(~is_missing(users, name), True).alias(name)
            )
            for name in users.columns
            if name in retained_columns or name in presence_columns
        )
    )


class Cleaning:
    """A cleaning run over a user table, exposing the cleaned rows, audit and rejected rows.

    Steps, in order: deduplicate to each person's first row, drop sparse columns, drop incomplete
    rows, parse dates, null out age outliers, drop income outliers. Each step's statistics are
    computed on its input rows. The table is shuffled once, to deduplicate; every later step is a
    filter or projection that reads only the columns it needs from the materialised result.
    ``date_formats`` lists Spark datetime patterns for non-ISO dates.
    """

    def __init__(
        self,
        users: DataFrame,
        max_missing_ratio: float = MAX_MISSING_RATIO,
        date_formats: Sequence[str] = (),
    ):
        self.users = users
        # Materialise the missing field names so only the cleaned table reads the large histories.
        missing_fields = [
            F.when(c.fails, c.subject)
            for c in missing_value_checks(users, REQUIRED_COLUMNS)
        ]
        missing_fields = F.array_compact(F.array(*missing_fields).cast("array<string>"))
        deduplicated = materialize_as_parquet(
            deduplicate(users, _copies=F.count("*")).withColumn(
                "_missing", missing_fields
            ),
            missing=_missing_counts(users),
            n_rows=F.sum("_copies"),
        )
        self.n_rows_before = deduplicated.metrics["n_rows"] or 0
        self.n_duplicates = self.n_rows_before - deduplicated.rows
        self.sparse_columns = _find_sparse_columns(
            users, deduplicated.metrics["missing"], deduplicated.rows, max_missing_ratio
        )
        self._candidates = parse_dates(
            deduplicated.df.drop("_copies", *self.sparse_columns),
            other_formats=date_formats,
        )
        self._lacks = {
            f"missing_{name}": F.array_contains("_missing", name)
            for name in existing_columns(self._candidates, REQUIRED_COLUMNS)
        }
        self._complete = self._candidates.filter(~any_of(self._lacks.values())).drop(
            "_missing"
        )
        self.fences = compute_outlier_fences(
            self._complete, numeric_columns(self._complete, OUTLIER_COLUMNS)
        )

    @cached_property
    def cleaned(self) -> DataFrame:
        """The cleaned rows, without the dropped columns."""
        return self._complete.transform(
            null_outliers, "age", self.fences.get("age")
        ).transform(drop_outlier_rows, "income", self.fences.get("income"))

    def in_full_layout(self, cleaned: DataFrame) -> DataFrame:
        """Restore dropped columns as nulls, for consumers that expect a fixed schema."""
        schema = parse_dates(self.users).schema
        null_columns = {
            name: F.lit(None).cast(schema[name].dataType)
            for name in self.sparse_columns
        }
        return cleaned.withColumns(null_columns).select(*map(column, schema.names))

    def deleted_anything(self) -> bool:
        """Return whether any row or column was removed. Modified values do not count."""
        if self.n_duplicates or self.sparse_columns:
            return True
        return not self._judged().filter("_reason IS NOT NULL").isEmpty()

    def _judged(self) -> DataFrame:
        """Return the deduplicated rows with a rejection ``_reason``, null for valid rows."""
        reasons = dict(self._lacks)
        if "income" in self.fences:
            reasons["income_outlier"] = self.fences["income"].excludes(
                as_double("income")
            )
        return self._candidates.withColumn("_reason", first_matching_name(reasons))

    def rejects(self) -> DataFrame:
        """Return every rejected row with its first matching ``reason``."""
        row_reasons = self._judged().select(
            "row_order", "_reason", F.lit(True).alias("_is_first")
        )
        reason = F.when(F.col("_is_first"), F.col("_reason")).otherwise("duplicate")
        return (
            self.users.join(row_reasons, "row_order", "left")
            .select(
                *existing_columns(self.users, [*LINEAGE_COLUMNS, "id"]),
                reason.alias("reason"),
            )
            .filter("reason IS NOT NULL")
        )

    def audit(self) -> DataFrame:
        """Return the ``affected`` count, fences and percentage change per step and subject."""
        reason = F.col("_reason")
        is_complete = reason.isNull() | (reason == "income_outlier")
        rows_before = F.lit(self.n_rows_before)
        rows_after = F.count_if(reason.isNull())
        columns_before = F.lit(len(data_columns(self.users)))
        columns_after = columns_before - len(self.sparse_columns)

        entries = [
            _audit_entry("rows_before", "table", rows_before),
            _audit_entry("columns_before", "table", columns_before),
            _audit_entry("duplicates", "table", F.lit(self.n_duplicates)),
        ]
        for name, n_missing in self.sparse_columns.items():
            entries.append(_audit_entry("sparse_column", name, F.lit(n_missing)))
        for name in existing_columns(self._candidates, REQUIRED_COLUMNS):
            entries.append(
                _audit_entry(
                    "incomplete", name, F.count_if(reason == f"missing_{name}")
                )
            )
        for name in existing_columns(self._candidates, DATE_COLUMNS):
            n_null_dates = F.count_if(is_complete & column(name).isNull())
            entries.append(_audit_entry("null_dates", name, n_null_dates))
        for name, fences in self.fences.items():
            n_outliers = F.count_if(is_complete & fences.excludes(as_double(name)))
            entries.append(_audit_entry("outliers", name, n_outliers, fences))
        has_deletions = (rows_after < rows_before) | (columns_after < columns_before)
        entries += [
            _audit_entry("rows_after", "table", rows_after, before=rows_before),
            _audit_entry(
                "columns_after", "table", columns_after, before=columns_before
            ),
            _audit_entry("deleted", "table", has_deletions),
        ]
        return (
            self._judged()
            .agg(F.array(*entries).alias("entries"))
            .select(F.inline("entries"))
        )


def _audit_entry(
    step: str,
    subject: str,
    affected: Column,
    fences: Fences = _NO_FENCES,
    before: Column | None = None,
) -> Column:
    change_pct = F.lit(None) if before is None else percent(affected - before, before)
    return F.struct(
        F.lit(step), F.lit(subject), affected, *map(F.lit, fences), change_pct
    ).cast(
        "struct<step: string, subject: string, affected: bigint, "
        "lower: double, upper: double, change_pct: double>"
    )
