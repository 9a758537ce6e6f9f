"""DuckDB reference queries for ``exports``. A write/read round trip must not change the data."""

from shoplens.plans import quality_sql, segments_sql

WRITE_CSV = segments_sql.DROP_SENSITIVE_COLUMNS
WRITE_PROFILE = quality_sql.QUALITY_PROFILE
