"""Tests for file sources and sinks. Corrupt files and edge-case strings are synthetic."""

import csv
import io
import json
import os
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import parquet

from shoplens.operators.combining import create_literal_table
from shoplens.session import settings
from shoplens.sources import footers, versions
from shoplens.sources.catalog_file import UnreadableCatalogError, read_catalog
from shoplens.sources.filesystem import list_entries
from shoplens.sources.growing_table import AppendOnlyTable
from shoplens.sources.keyed_table import MergeOnReadTable
from shoplens.sources.sinks import read_csv, write_csv, write_listings
from shoplens.sources.user_files import NoUsableFilesError, UserFiles
from shoplens.sources.versions import get_current_path, publish
from tests.small_shop import CATALOG_DOCUMENT, PRODUCTS, U
from tests.support import (
    assert_rows,
    collect_sorted_rows,
    write_corrupt_file,
    write_unopenable_file,
)

NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def write_file(path: Path, **columns):
    path.parent.mkdir(exist_ok=True)
    parquet.write_table(pa.table(columns), path)


def test_reads_each_valid_row_once_from_mixed_directory(spark, tmp_path, caplog):
    write_file(tmp_path / "a.parquet", income=[1, 2], note=["x", None])
    write_file(tmp_path / "b [1]+50%, 二.parquet", income=[2.5, float("nan")])
    write_file(tmp_path / "empty.parquet", income=pa.array([], pa.int64()))
    write_file(tmp_path / "k=1" / "copy.parquet", income=[9])
    (tmp_path / "broken.parquet").write_bytes(b"PAR1 not a table")
    (tmp_path / "zero.parquet").touch()
    (tmp_path / "notes.txt").write_text("not a table")

    files = UserFiles(spark, str(tmp_path))
    assert_rows(
        files.read(),
        [
            (0, "a.parquet", 1.0, "x"),
            (1, "a.parquet", 2.0, None),
            (2, "b [1]+50%, 二.parquet", 2.5, None),
            (3, "b [1]+50%, 二.parquet", None, None),
        ],
    )
    assert_rows(
        files.manifest(),
        [
            ("a.parquet", 2, 4, "income, note"),
            ("b [1]+50%, 二.parquet", 2, 4, "income"),
            ("empty.parquet", 0, 4, "income"),
        ],
    )
    assert_rows(
        files.unreadable.select("file_name"), [("broken.parquet",), ("zero.parquet",)]
    )
    assert "broken.parquet" in caplog.text


def test_reads_mixed_struct_and_json_columns_and_nanosecond_timestamps(spark, tmp_path):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 7)
    write_file(tmp_path / "a.parquet", history=['{"n": 1}'], seen=[None])
    write_file(
        tmp_path / "b.parquet",
        history=[{"n": 2}],
        seen=pa.array([timestamp], pa.timestamp("ns")),
    )
    assert_rows(
        UserFiles(spark, str(tmp_path)).read().select("history", "seen"),
        [('{"n": 1}', None), ('{"n":2}', timestamp)],
    )


def test_many_files_are_inspected_on_executors_and_ordered_by_name(spark, tmp_path):
    for file_index in range(70):
        write_file(
            tmp_path / f"{file_index:02}.parquet",
            n=[2 * file_index, 2 * file_index + 1],
        )
    df = UserFiles(spark, str(tmp_path)).read()
    assert_rows(df.select("row_order", "n"), [(n, n) for n in range(140)])


def test_reads_single_file_regardless_of_extension(spark, tmp_path):
    path = tmp_path / "users.pq"
    write_file(path, row_order=[7], source_file=["original"], __index_level_0__=[3])
    assert_rows(UserFiles(spark, str(path)).read(), [(7, "original")])


@pytest.mark.parametrize(
    ("n_bytes", "arrow_reaches"), [(9, True), (2**21, True), (2**21, False)]
)
def test_reports_corrupt_and_unopenable_files_and_reads_hidden_files(
    spark, tmp_path, monkeypatch, n_bytes, arrow_reaches
):
    monkeypatch.setattr(footers, "_arrow_reaches", lambda path: arrow_reaches)
    write_file(tmp_path / "a +%.parquet", n=[3], ballast=[os.urandom(n_bytes)])
    write_file(tmp_path / "_b.parquet", n=[2])
    write_file(tmp_path / ".c.parquet", n=[1])
    write_corrupt_file(pa.table({"n": [8, 9]}), tmp_path / "torn.parquet")
    write_unopenable_file(tmp_path / "locked.parquet")

    files = UserFiles(spark, str(tmp_path))
    assert_rows(
        files.read().select("row_order", "source_file", "n"),
        [(0, ".c.parquet", 1), (1, "_b.parquet", 2), (2, "a +%.parquet", 3)],
    )
    assert collect_sorted_rows(files.manifest(), "total_rows") == [(3,)] * 3
    assert collect_sorted_rows(files.unreadable, "file_name") == [
        ("locked.parquet",),
        ("torn.parquet",),
    ]


def test_renumbers_all_rows_if_any_file_lacks_row_order(spark, tmp_path):
    write_file(tmp_path / "a.parquet", n=[0, 1])
    write_file(tmp_path / "b.parquet", n=[2, 3], row_order=[0, 1])
    df = UserFiles(spark, str(tmp_path)).read()
    assert_rows(df.select("row_order", "n"), [(n, n) for n in range(4)])


def test_input_without_usable_files_raises(spark, tmp_path):
    (tmp_path / "broken.parquet").write_bytes(b"nothing")
    for path in (tmp_path, tmp_path / "absent"):
        with pytest.raises(NoUsableFilesError):
            UserFiles(spark, str(path))


@pytest.mark.parametrize(
    ("text", "products"),
    [(CATALOG_DOCUMENT, PRODUCTS), ('{"products": []}', []), ("{}", [])],
)
def test_reads_catalog_from_single_json_document(spark, tmp_path, text, products):
    (tmp_path / "catalog.json").write_text(text)
    assert_rows(read_catalog(spark, str(tmp_path / "catalog.json")), products)


def test_catalog_entries_are_validated_independently(spark, tmp_path):
    entries = [
        '{"id": 2, "name": "x", "name": "y", "price": 1, "price": 2.5}',
        json.dumps('{"id": 3}'),
        json.dumps({"id": 'a"\\', "category": "电", "price": "4"}),
        '[{"id": 5}], 6, null, {"id": null}',
    ]
    (tmp_path / "catalog.json").write_text(f'{{"products": [{", ".join(entries)}]}}')
    assert_rows(
        read_catalog(spark, str(tmp_path / "catalog.json")),
        [("2", U, 2.5), ('a"\\', "电", 0.0)],
    )


def test_reads_catalog_exceeding_parsed_value_size_limit(spark, tmp_path):
    products = [{"id": n, "description": "x" * 100_000} for n in range(1400)]
    assert (tmp_path / "catalog.json").write_text(
        json.dumps({"products": products})
    ) > 2**27
    assert read_catalog(spark, str(tmp_path / "catalog.json")).count() == len(products)


@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        CATALOG_DOCUMENT[:-9],
        CATALOG_DOCUMENT * 2,
        "[{}, {}]",
        '{"products": 5}',
        "null",
    ],
)
def test_unreadable_catalog_raises(spark, tmp_path, text):
    if text is not None:
        (tmp_path / "catalog.json").write_text(text)
    with pytest.raises(UnreadableCatalogError):
        read_catalog(spark, str(tmp_path / "catalog.json"))


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    values = [
        'a"b, c',
        " padded ",
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
        "back\\",
        "中文",
        "#",
        '"',
    ]
    values += ["", None]
    df = create_literal_table(
        spark, [(value, n) for n, value in enumerate(values)], "text string, n int"
    )
    with settings(spark, NO_COALESCE_CONFIG):
        assert write_csv(df, str(tmp_path / "out"), order_by=["n"])

    written_rows = []
    for part_file in sorted((tmp_path / "out").glob("*.csv")):
        content = part_file.read_bytes()
        assert content.startswith(b"\xef\xbb\xbftext,n\n")
        written_rows += list(
            csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
        )[1:]
    assert [text for text, _ in written_rows] == [value or "" for value in values]
    assert_rows(
        read_csv(spark, str(tmp_path / "out"), df.schema), map(tuple, df.collect())
    )


def test_write_csv_skips_empty_dataframe(spark, tmp_path):
    assert not write_csv(spark.range(0), str(tmp_path / "out"))
    assert not list(tmp_path.iterdir())


def test_write_csv_does_not_checkpoint_or_overwrite(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", None)
    assert write_csv(spark.range(3), str(tmp_path / "out"))
    with pytest.raises(FileExistsError):
        write_csv(spark.range(5), str(tmp_path / "out"))
    assert read_csv(spark, str(tmp_path / "out"), "id bigint").count() == 3


def test_write_listings_preserves_order_across_part_files(spark, tmp_path):
    entries_df = (
        spark.range(200)
        .repartition(5)
        .selectExpr(
            "if(id % 2 = 0, 'even', 'odd') AS listing",
            "id AS position",
            "'项 ' || id AS pattern_line",
            "'m' AS metric_line",
        )
    )
    with settings(spark, NO_COALESCE_CONFIG):
        write_listings(entries_df, str(tmp_path / "out"))
    part_files = sorted((tmp_path / "out" / "listing=odd").glob("*.txt"))
    assert len(part_files) > 1
    text = "".join(part_file.read_text("utf-8") for part_file in part_files)
    assert text == "".join(f"项 {n}\nm\n" for n in range(1, 200, 2))


def test_interrupted_run_never_becomes_current_version(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        get_current_path(spark, root)
    with publish(spark, root) as first_path:
        pass
    with pytest.raises(KeyboardInterrupt), publish(spark, root) as interrupted_path:
        Path(interrupted_path).mkdir()
        raise KeyboardInterrupt
    assert not Path(interrupted_path).exists()
    (tmp_path / "000002-left-by-a-killed-run").mkdir()
    assert get_current_path(spark, root) == first_path
    with publish(spark, root) as rerun_path:
        pass
    assert get_current_path(spark, root) == rerun_path != interrupted_path


def test_upserts_are_idempotent_across_compaction(spark, tmp_path):
    table = MergeOnReadTable(spark, str(tmp_path), ["key"], compact_after=2)
    expected = {}
    for step, keys in enumerate(
        [["a", "b", None], ["b", "c"], [None, "c"], ["a"], ["d"], []]
    ):
        updates = dict.fromkeys(keys, step)
        updates_df = create_literal_table(
            spark, updates.items(), "key string, step int"
        )
        table.upsert(updates_df, f"delivery{step}")
        table.upsert(updates_df.selectExpr("key", "-1 AS step"), "delivery0")
        expected |= updates
        assert_rows(table.read(), expected.items())


def test_finds_latest_version_without_listing_all_versions(
    spark, tmp_path, monkeypatch
):
    for _ in range(203):
        with publish(spark, str(tmp_path)) as latest_path:
            pass
    listed_entries = []

    def list_entries_spy(spark, path):
        listed_entries.extend(entries := list_entries(spark, path))
        return entries

    monkeypatch.setattr(versions, "list_entries", list_entries_spy)
    assert get_current_path(spark, str(tmp_path)) == latest_path
    assert len(listed_entries) < 10


def test_append_only_table_compacts_without_losing_rows(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), "rows", sort_key="id")
    for batch_index in range(17):
        with publish(spark, str(tmp_path)) as path:
            table.add(spark.range(batch_index, 34, 17, 1), path)
    assert_rows(table.read(), [(n,) for n in range(34)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3
    assert_rows(table.unseen(spark.range(30, 36)), [(34,), (35,)])
