"""Run all purchase pattern analyses on the user files and product catalog in a single job."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.execution import Stored, run_concurrently, store, materialize_as_parquet
from shoplens.jobs import JobResult
from shoplens.operators.combining import create_literal_table, union_tables
from shoplens.operators.itemsets import format_itemset_columns
from shoplens.operators.purchases import purchase_facts
from shoplens.operators.rules import RULE_COUNT_COLUMNS
from shoplens.operators.sales import high_price_payments, refund_rates
from shoplens.operators.seasonality import calendar_counts, seasonality_matrices
from shoplens.operators.sequences import (
    categories_metric,
    sequential_patterns,
    top_sequences,
)
from shoplens.operators.shop_patterns import RULE_SETS, BasketPatterns
from shoplens.sources.catalog_file import read_catalog
from shoplens.sources.sinks import write_csv, write_listings
from shoplens.sources.user_files import UserFiles, run_on_readable_files
from shoplens.sources.versions import publish

logger = logging.getLogger(__name__)


def mine_purchase_patterns(
    spark: SparkSession,
    input_path: str,
    catalog_path: str,
    output_dir: str,
    verify_pages: bool = False,
    date_formats: Sequence[str] = (),
) -> JobResult:
    """Publish rules, listings, calendar matrices, sequences, payments and refund rates.

    The JSON is parsed once into a materialized fact table that all analyses read concurrently.
    The returned table lists every finding as ``result, label, detail, count, value``.
    """
    run_mining = partial(_mine_patterns, spark, catalog_path, output_dir, date_formats)
    return run_on_readable_files(spark, input_path, run_mining, verify_pages)


def _mine_patterns(
    spark: SparkSession,
    catalog_path: str,
    output_dir: str,
    date_formats: Sequence[str],
    files: UserFiles,
) -> JobResult:
    users, catalog = run_concurrently(
        spark, files.read, lambda: read_catalog(spark, catalog_path)
    )
    facts = materialize_as_parquet(
        purchase_facts(users, catalog, date_formats).drop("item_id"),
        categories=categories_metric(),
    )
    logger.info("Kept %d purchased items.", facts.rows)
    totals = create_literal_table(spark, [(facts.rows,)], "n_items bigint")

    with publish(spark, output_dir) as run:
        files.report_unreadable(run)
        *findings, _ = run_concurrently(
            spark,
            *(
                partial(report_fn, facts.df, run)
                for report_fn in (
                    _baskets,
                    _report_calendar_patterns,
                    _report_high_price_payments,
                    _report_refund_rates,
                )
            ),
            partial(_report_sequential_patterns, facts, run),
            lambda: write_csv(totals, f"{run}/report/totals"),
        )
    return JobResult(run, union_tables(findings))


def write_matrices(counts: DataFrame, output_dir: str) -> None:
    """Write a pivoted table for each grain of ``calendar_counts`` to ``<grain>_patterns``."""
    run_concurrently(
        counts.sparkSession,
        *(
            partial(write_csv, matrix, f"{output_dir}/{grain}_patterns", ["category"])
            for grain, matrix in seasonality_matrices(counts).items()
        ),
    )


def _to_findings(
    df: DataFrame,
    result: str,
    label: str,
    count: str,
    detail: str = "''",
    value: str = "NULL",
) -> DataFrame:
    return df.selectExpr(
        f"{result} AS result",
        f"{label} AS label",
        f"{detail} AS detail",
        f"{count} AS count",
        f"double({value}) AS value",
    )


def _baskets(facts: DataFrame, run: str) -> DataFrame:
    patterns = BasketPatterns(facts)
    itemsets = format_itemset_columns(patterns.itemsets)
    rules = format_itemset_columns(patterns.rules)

    def write_rules(rule_set: str) -> None:
        rule_set_df = rules.filter(F.col("rule_set") == rule_set).drop(
            "rule_set", *RULE_COUNT_COLUMNS
        )
        write_csv(
            rule_set_df,
            f"{run}/{rule_set}",
            [F.desc("lift"), "antecedents", "consequents"],
        )

    run_concurrently(
        facts.sparkSession,
        lambda: write_listings(patterns.listings(), f"{run}/listings"),
        *(partial(write_rules, rule_set) for rule_set in RULE_SETS),
        lambda: write_csv(
            patterns.top_itemsets(),
            f"{run}/report/top_itemsets",
            ["basket_kind", "rank"],
        ),
        lambda: write_csv(
            patterns.top_rules(), f"{run}/report/top_rules", ["rule_set", "rank"]
        ),
    )
    return _to_findings(
        itemsets, "basket_kind || '_itemsets'", "items", "freq", value="support"
    ).union(
        _to_findings(
            rules, "rule_set", "antecedents", "freq", "consequents", "confidence"
        )
    )


def _report_sequential_patterns(facts: Stored, run: str) -> DataFrame:
    pairs = store(sequential_patterns(facts))
    write_csv(
        pairs,
        f"{run}/sequential_patterns",
        [F.desc("count"), "antecedent", "consequent"],
    )
    write_csv(top_sequences(pairs.df), f"{run}/report/top_sequences", ["rank"])
    return _to_findings(
        pairs.df, "'sequential_patterns'", "antecedent", "count", "consequent"
    )


def _report_calendar_patterns(facts: DataFrame, run: str) -> DataFrame:
    counts = store(calendar_counts(facts)).df
    write_matrices(counts, run)
    return _to_findings(counts, "grain", "category", "count", "period")


def _report_high_price_payments(facts: DataFrame, run: str) -> DataFrame:
    payments = store(high_price_payments(facts))
    write_csv(
        payments, f"{run}/high_price_payments", [F.desc("count"), "payment_method"]
    )
    return _to_findings(payments.df, "'high_price_payments'", "payment_method", "count")


def _report_refund_rates(facts: DataFrame, run: str) -> DataFrame:
    rates = store(refund_rates(facts))
    write_csv(rates, f"{run}/refund_rates", [F.desc("refund_rate"), "category"])
    return _to_findings(
        rates.df, "'refund_rates'", "category", "refund_count", value="refund_rate"
    )
