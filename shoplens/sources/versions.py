"""Versioned output directories with atomic commits.

Each write goes to a new subdirectory and is committed by creating an empty marker file with the
same name. Readers therefore never see the output of an interrupted run, and no rename is needed
(object stores have no atomic rename). A failed run deletes its own subdirectory; earlier versions
are never modified. Assumes a single writer.

Markers are stored in a tree with 100 entries per directory, so version lookups do not slow down
as versions accumulate.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from shoplens.sources.filesystem import create_marker, list_entries, new_folder

_MARKER_DIR = "_published"


class Version(NamedTuple):
    number: int
    label: str
    path: str


def _marker_dir(root: str, number: int) -> str:
    return f"{root}/{_MARKER_DIR}/{number // 10_000:02d}/{number // 100 % 100:02d}"


def _parse_version(root: str, marker_name: str) -> Version:
    number, _, label = marker_name.split("-", 2)
    return Version(int(number), label, f"{root}/{marker_name}")


def iter_versions_newest_first(spark: SparkSession, root: str) -> Iterator[Version]:
    """Iterate over committed versions, newest first, listing marker directories lazily."""

    def walk(directory: str) -> Iterator[Version]:
        entries = list_entries(spark, directory)
        for entry in sorted(
            entries, key=lambda entry: -int(entry.name.partition("-")[0])
        ):
            yield from (
                [_parse_version(root, entry.name)]
                if entry.is_file
                else walk(entry.path)
            )

    return walk(f"{root}/{_MARKER_DIR}")


def get_latest_version(spark: SparkSession, root: str) -> Version | None:
    return next(iter_versions_newest_first(spark, root), None)


def get_version(spark: SparkSession, root: str, number: int) -> Version:
    """Return the committed version with this number. Numbers are consecutive, starting at 1."""
    markers = list_entries(spark, _marker_dir(root, number))
    (name,) = (
        marker.name for marker in markers if marker.name.startswith(f"{number:06d}-")
    )
    return _parse_version(root, name)


def is_published(spark: SparkSession, root: str, name: str) -> bool:
    """Return whether the subdirectory ``name`` is a committed version."""
    return bool(
        list_entries(
            spark, f"{_marker_dir(root, _parse_version(root, name).number)}/{name}"
        )
    )


def get_current_path(spark: SparkSession, root: str) -> str:
    """Return the path of the latest committed version."""
    if version := get_latest_version(spark, root):
        return version.path
    raise FileNotFoundError(f"Nothing has been published in {root} yet.")


def count_versions(spark: SparkSession, root: str) -> int:
    version = get_latest_version(spark, root)
    return version.number if version else 0


@contextmanager
def publish(spark: SparkSession, root: str, label: str = "run") -> Iterator[str]:
    """Yield a new output path and commit it as the current version if the block succeeds."""
    if not re.fullmatch(r"[\w.-]+", label):
        raise ValueError(
            f"A label may hold letters, digits, '_', '.' and '-', unlike {label!r}."
        )
    number = 1 + count_versions(spark, root)
    with new_folder(spark, root, prefix=f"{number:06d}", suffix=label) as name:
        yield f"{root}/{name}"
    create_marker(spark, f"{_marker_dir(root, number)}/{name}")
