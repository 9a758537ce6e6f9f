"""End-to-end job tests, from synthetic input files to published output."""

import csv
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shoplens.cli import main
from shoplens.domain import IDENTITY_COLUMNS
from shoplens.jobs.catalog_revision import ItemStore, revise_catalog
from shoplens.jobs.distribution_report import report_distributions
from shoplens.jobs.high_value_export import export_high_value_users
from shoplens.jobs.purchase_archive import (
    ArchiveMismatchError,
    archive_purchases,
    validate_control_totals,
    read_archive,
)
from shoplens.jobs.purchase_patterns import mine_purchase_patterns
from shoplens.jobs.quality_assessment import assess_quality
from shoplens.jobs.rule_refresh import RuleStore
from shoplens.jobs.user_table import UserTable
from shoplens.operators.baskets import category_baskets
from shoplens.operators.purchases import purchase_facts
from shoplens.operators.sales import purchase_counters
from shoplens.operators.shop_patterns import mine_rules_for_kind
from shoplens.sources.catalog_file import UnreadableCatalogError, read_catalog
from shoplens.sources.keyed_table import MergeOnReadTable
from shoplens.sources.versions import get_current_path
from tests import small_shop
from tests.support import (
    assert_rows,
    login,
    purchase,
    collect_sorted_rows,
    user,
    user_table,
    write_corrupt_file,
    write_unopenable_file,
)


def write_delivery(spark, directory: Path, rows, without=()) -> str:
    user_table(spark, rows).drop(*without).repartition(2).write.parquet(str(directory))
    return str(directory)


def list_output_dirs(directory) -> set[str]:
    return {entry.name for entry in Path(directory).iterdir() if entry.is_dir()}


def read_csv_rows(directory) -> list[dict]:
    contents = (
        part_file.read_text("utf-8-sig")
        for part_file in sorted(Path(directory).glob("*.csv"))
    )
    return [row for content in contents for row in csv.DictReader(content.splitlines())]


def read_json_rows(directory) -> list[dict]:
    part_files = Path(directory).glob("*.json")
    return [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_text("utf-8").splitlines()
    ]


@pytest.fixture
def catalog_file(tmp_path) -> str:
    (tmp_path / "catalog.json").write_text(small_shop.CATALOG_DOCUMENT)
    return str(tmp_path / "catalog.json")


@pytest.mark.parametrize(
    ("job", "evidence", "measure"),
    [
        (assess_quality, "columns", "n_rows"),
        (report_distributions, "files", "total_rows"),
        (export_high_value_users, "segment_summary", "n_rows"),
        (mine_purchase_patterns, "report/totals", "n_items"),
    ],
)
def test_job_excludes_all_rows_from_unreadable_files(
    spark, tmp_path, catalog_file, job, evidence, measure
):
    input_dir = write_delivery(spark, tmp_path / "in", [user(0), user(1)])
    write_corrupt_file(
        user_table(spark, [user(2), user(3)]).toArrow(), Path(input_dir, "torn.parquet")
    )
    write_unopenable_file(Path(input_dir, "locked.parquet"))
    catalog_args = [catalog_file] if job is mine_purchase_patterns else []
    run = job(spark, input_dir, *catalog_args, str(tmp_path / "out"))

    output_rows = read_csv_rows(f"{run.path}/{evidence}") + read_json_rows(
        f"{run.path}/{evidence}"
    )
    assert {int(row[measure]) for row in output_rows} == {2}
    unreadable_df = spark.read.csv(
        f"{run.path}/unreadable_files", header=True, multiLine=True
    )
    assert collect_sorted_rows(unreadable_df, "file_name") == [
        ("locked.parquet",),
        ("torn.parquet",),
    ]


def test_quality_job_writes_cleaned_users_only_if_data_was_dropped(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    report_dirs = {"profiles", "columns", "cleaning_log", "findings"}
    dirty_rows = [user(0, address=None), user(1), user(1, row_order=2)]
    run = assess_quality(
        spark, write_delivery(spark, tmp_path / "flawed", dirty_rows), output_dir
    )
    assert list_output_dirs(run.path) == report_dirs | {"cleaned_users"}
    cleaned_df = spark.read.parquet(f"{run.path}/cleaned_users")
    assert cleaned_df.count() == 2 and "address" not in cleaned_df.columns
    assert_rows(
        run.table,
        [tuple(row.values()) for row in read_json_rows(f"{run.path}/profiles")],
    )
    columns = read_json_rows(f"{run.path}/columns")
    types_by_stage = {
        c["stage"]: c["data_type"] for c in columns if c["column_name"] == "last_login"
    }
    assert types_by_stage == {"raw": "string", "cleaned": "timestamp_ntz"}

    assess_quality(
        spark, write_delivery(spark, tmp_path / "sound", [user(0), user(1)]), output_dir
    )
    assert list_output_dirs(get_current_path(spark, output_dir)) == report_dirs


def test_distribution_job_skips_outputs_for_missing_columns(spark, tmp_path):
    rows = [user(n, login_history=login(40 * n, 20 * n)) for n in range(4)]
    base_dirs = {"files", "summary", "histogram", "density_curve"}
    run = report_distributions(
        spark, write_delivery(spark, tmp_path / "a", rows), str(tmp_path / "out")
    )
    assert list_output_dirs(run.path) == base_dirs | {"box_stats", "session_bands"}
    assert sum(int(row["n_rows"]) for row in read_csv_rows(f"{run.path}/files")) == 4
    assert len(read_csv_rows(f"{run.path}/histogram")) == 80

    partial_input = write_delivery(
        spark, tmp_path / "b", rows, without=["login_history", "gender"]
    )
    run = report_distributions(spark, partial_input, str(tmp_path / "out"))
    assert list_output_dirs(run.path) == base_dirs
    assert {row.subject for row in run.table.collect()} == {"income"}

    minimal_input = write_delivery(
        spark, tmp_path / "c", rows, without=["login_history", "income"]
    )
    assert list_output_dirs(
        report_distributions(spark, minimal_input, str(tmp_path / "out")).path
    ) == {
        "files",
        "summary",
    }


def test_export_omits_pii_columns_and_skips_empty_segment(spark, tmp_path):
    high_value_fields = {
        "login_history": login(99, 99),
        "purchase_history": purchase("x", [1, 2], avg_price=99),
    }
    input_dir = write_delivery(
        spark, tmp_path / "a", [user(0), user(1, **high_value_fields)]
    )
    run = export_high_value_users(spark, input_dir, str(tmp_path / "out"))
    (exported_row,) = read_csv_rows(f"{run.path}/high_value_users")
    assert exported_row["user_name"] == "user1"
    assert not {
        "fullname",
        "email",
        "address",
        "login_history",
        "purchase_history",
    } & set(exported_row)
    assert read_csv_rows(f"{run.path}/segment_summary")[0]["pct"] == "50.0"
    assert len(read_csv_rows(f"{run.path}/segment_describe")) == 6

    input_dir = write_delivery(spark, tmp_path / "b", [user(0)])
    Path(input_dir, "broken.parquet").touch()
    run = export_high_value_users(spark, input_dir, str(tmp_path / "out"))
    assert list_output_dirs(run.path) == {"segment_summary", "unreadable_files"}


def test_patterns_job_writes_all_non_empty_results(spark, tmp_path):
    (tmp_path / "catalog.json").write_text(small_shop.CATALOG_DOCUMENT)
    run = mine_purchase_patterns(
        spark,
        write_delivery(spark, tmp_path / "users", small_shop.ROWS),
        str(tmp_path / "catalog.json"),
        str(tmp_path / "out"),
    )
    assert list_output_dirs(run.path) == {
        *("category_rules", "payment_rules", "listings", "report"),
        *(
            "quarter_patterns",
            "month_patterns",
            "weekday_patterns",
            "sequential_patterns",
        ),
        *("high_price_payments", "refund_rates"),
    }
    assert len(list_output_dirs(f"{run.path}/listings")) == 5
    assert list_output_dirs(f"{run.path}/report") == {
        "totals",
        "top_itemsets",
        "top_rules",
        "top_sequences",
    }
    assert read_csv_rows(f"{run.path}/report/totals") == [{"n_items": "8"}]
    assert [row["category"] for row in read_csv_rows(f"{run.path}/refund_rates")] == [
        "F",
        "E",
    ]
    assert read_csv_rows(f"{run.path}/quarter_patterns")[0] == {
        "category": "C",
        "2024-Q1": "2",
        "2024-Q4": "",
    }
    (listing_file,) = Path(run.path, "listings", "listing=category_rules").glob("*.txt")
    assert listing_file.read_text("utf-8").splitlines()[:2] == [
        "规则: C, E => F",
        "支持度: 0.2500, 置信度: 1.0000, 提升度: 4.0000",
    ]


def duplicate_user(user_id, row_order):
    return user(user_id, row_order=row_order)


def test_user_merge_is_order_independent_and_idempotent(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("shoplens.sources.growing_table._MERGED_AT_ONCE", 2)
    table = UserTable(spark, str(tmp_path))
    table.create(user_table(spark, [duplicate_user(1, 50), duplicate_user(1, 51)]))
    late_df = user_table(
        spark, [duplicate_user(2, 9), duplicate_user(2, 9), duplicate_user(1, 50)]
    )
    table.merge(late_df)
    table.merge(user_table(spark, [duplicate_user(2, 3), duplicate_user(2, 9)]))
    table.merge(late_df)
    table.merge(late_df.drop("address"))
    expected = [("user_records", 50, 1, 3), ("user_feed", 3, 2, 2)]
    assert_rows(table.read().select("origin", "row_order", "id", "n_rows"), expected)
    receipts_df = MergeOnReadTable(
        spark, str(tmp_path), IDENTITY_COLUMNS
    ).receipts.read()
    assert_rows(receipts_df, [(3,), (9,), (50,)])
    assert len({Path(file).parent for file in receipts_df.inputFiles()}) == 2

    failing_df = (
        user_table(spark, [user(4)])
        .repartition(2)
        .withColumn("age", F.raise_error("stopped").cast("int"))
    )
    with pytest.raises(Exception, match="stopped"):
        table.merge(failing_df)
    assert_rows(table.read().select("origin", "row_order", "id", "n_rows"), expected)


def test_incremental_rule_refresh_matches_full_recompute(spark, tmp_path):
    facts_df = purchase_facts(small_shop.users(spark), small_shop.catalog(spark))
    rule_store = RuleStore(spark, str(tmp_path))
    for batch_filter in ("row_order % 2 = 0", "row_order % 2 = 1", "row_order % 2 = 1"):
        rule_store.add(facts_df.filter(batch_filter))
    rule_store.refresh()
    assert collect_sorted_rows(rule_store.baskets()) == collect_sorted_rows(
        category_baskets(facts_df)
    )
    assert collect_sorted_rows(rule_store.rules()) == collect_sorted_rows(
        mine_rules_for_kind(facts_df, "category")
    )


def test_cli_runs_job_on_files_without_row_order(spark, tmp_path, capsys):
    rows = [user(0), user(1)]
    input_dir = write_delivery(
        spark, tmp_path / "in", rows, without=["row_order", "source_file"]
    )
    main(["high-value", "--input", input_dir, "--output", str(tmp_path / "out")])
    assert "purchase_items_count" in capsys.readouterr().out
    assert (
        read_csv_rows(
            f"{get_current_path(spark, str(tmp_path / 'out'))}/segment_summary"
        )[0]["n_rows"]
        == "2"
    )


def test_cli_incremental_merge_requires_row_order(spark, tmp_path):
    def merge_users(input_dir, *options):
        main(
            [
                "merge-users",
                "--input",
                input_dir,
                "--output",
                str(tmp_path / "table"),
                *options,
            ]
        )

    unnumbered_input = write_delivery(
        spark, tmp_path / "export", [user(0)], without=["row_order"]
    )
    merge_users(unnumbered_input, "--initial")
    merge_users(write_delivery(spark, tmp_path / "feed", [user(0), user(1)]))
    with pytest.raises(SystemExit, match="row_order"):
        merge_users(unnumbered_input)
    stored_df = UserTable(spark, str(tmp_path / "table")).read()
    assert_rows(stored_df.select("id", "n_rows"), [(0, 2), (1, 1)])


def test_archive_rebuilds_selected_months_and_validates_control_totals(
    spark, tmp_path, catalog_file
):
    root = str(tmp_path / "out")
    slash_date_user = user(8, purchase_history=purchase("2024/02/05", [1]))
    input_dir = write_delivery(
        spark, tmp_path / "in", [*small_shop.ROWS, slash_date_user]
    )
    first_run = archive_purchases(spark, input_dir, catalog_file, root)
    expected_totals = {
        "2024-1": (3, 5, 1, 3, 23200.0),
        "2024-2": (1, 1, 1, 0, 200.0),
        "2024-10": (1, 2, 1, 0, 6000.0),
        "none": (4, 0, 0, 0, 0.0),
    }
    assert_rows(
        first_run.table.drop("source_file"),
        [(month, *row) for month, row in expected_totals.items()],
    )
    with pytest.raises(ArchiveMismatchError, match="2024-10"):
        validate_control_totals(
            read_archive(spark, root).filter("item_id != '99'"), first_run.table
        )

    path_args = ["--input", input_dir, "--catalog", catalog_file, "--output", root]
    main(
        [
            "archive",
            *path_args,
            "--months",
            "2024-2",
            "none",
            "--date-formats",
            "yyyy/MM/dd",
        ]
    )
    assert all(
        first_run.path in file
        for file in read_archive(spark, root, ["2024-1"]).inputFiles()
    )
    facts_df = purchase_facts(
        spark.read.parquet(input_dir), small_shop.catalog(spark), ["yyyy/MM/dd"]
    )
    assert collect_sorted_rows(
        read_archive(spark, root), *facts_df.columns
    ) == collect_sorted_rows(facts_df)


def test_catalog_revision_moves_items_between_counters(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    revision_file = tmp_path / "revision.json"
    item_store = ItemStore(spark, store_dir)
    item_store.create(
        purchase_facts(small_shop.users(spark), small_shop.catalog(spark))
    )
    with pytest.raises(UnreadableCatalogError):
        revise_catalog(spark, store_dir, str(revision_file))

    products = [
        {"id": n, "category": "E", "price": price}
        for n, price in ((1, 6000), (3, 5001))
    ]
    revision_file.write_text(json.dumps({"products": products}))
    changes_df = revise_catalog(spark, store_dir, str(revision_file)).table
    assert_rows(
        changes_df.filter("counter IN ('total', 'high_price')").drop(
            "counter", "period"
        ),
        [
            *[
                ("E", 4, 5, 0, 1),
                ("C", 2, 0, 2, 0),
                ("F", 1, 0, 1, 0),
                (small_shop.U, 1, 3, 0, 2),
            ],
            *[("card", 3, 3, 0, 0), ("cash", 0, 1, 0, 1), (small_shop.U, 1, 1, 0, 0)],
        ],
    )
    facts_df = purchase_facts(
        small_shop.users(spark), read_catalog(spark, str(revision_file))
    )
    assert collect_sorted_rows(item_store.items()) == collect_sorted_rows(facts_df)
    assert collect_sorted_rows(item_store.counters()) == collect_sorted_rows(
        purchase_counters(facts_df)
    )

    files_before = item_store.items().inputFiles()
    rerun_df = revise_catalog(spark, store_dir, str(revision_file)).table
    assert (
        rerun_df.filter("n_left + n_entered > 0").isEmpty()
        and item_store.items().inputFiles() == files_before
    )
