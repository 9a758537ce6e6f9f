import random
from contextlib import nullcontext

import pytest
from pyspark.sql import functions as F

from shoplens.llm.prefix_join import join_matching_prefixes
from shoplens.llm.queries import URL_RULES
from shoplens.llm.url_filter import RULE_SCHEMA, apply_url_rules
from shoplens.operators.combining import create_literal_table
from tests.support import force_large_table_paths, assert_rows


def run_url_filter(spark, pages, rules, **options):
    pages_df = create_literal_table(spark, pages, "page_id bigint, url string")
    conflicting_cols = {
        name: F.lit(1) for name in ("host", "path", "rule", "verdict", "key", "label")
    }
    return apply_url_rules(
        pages_df.withColumns(conflicting_cols),
        create_literal_table(spark, rules, RULE_SCHEMA),
        **options,
    )


def test_parses_urls_and_applies_rules(spark):
    long_path = "/es/" + "x" * 100_000
    cases = [
        (
            "https://M.EXAMPLE.com/en/1?a#b",
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "x://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?u=http://a.net/es/", "example.com", "", None, "allow"),
        ("ftp://É.net/fr/\n", "É.net", "/fr/\n", "net/fr/", "block"),
        (f"://net{long_path}", "net", long_path, "net/es/", "block"),
        ("example.net/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = [(n, case[0]) for n, case in enumerate(cases)] + [(None, ""), (None, "")]
    invalid_rules = [(None, "/", "block"), ("", "", "block"), ("com", "", None)]
    assert_rows(
        run_url_filter(spark, pages, [*URL_RULES, *URL_RULES, *invalid_rules]),
        [(n, *case[1:]) for n, case in enumerate(cases)]
        + [(None, "", "", None, "allow")],
    )


@pytest.mark.parametrize("is_huge", [False, True])
def test_nested_rules_match_brute_force(spark, is_huge):
    rng = random.Random(1)

    def generate_host_and_path(max_parts):
        labels = rng.choices(
            ["a", "ab", "a-b", "😀", "\uffee"], k=rng.randint(1, max_parts)
        )
        segments = rng.choices(["/", "/a", "/ab", "/é"], k=rng.randint(0, max_parts))
        return ".".join(labels), "".join(segments)

    rules = [
        (*generate_host_and_path(2), rng.choice(["allow", "block"])) for _ in range(120)
    ]
    url_parts = [generate_host_and_path(3) for _ in range(400)] + [("a.a", "/a")] * 200
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(h + p), len(h), verdict, h + p)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        expected.append((page_id, host, path, rule, verdict))
    pages = [
        (page_id, f"http://{host}{path}")
        for page_id, (host, path) in enumerate(url_parts)
    ]
    with force_large_table_paths(spark, 60) if is_huge else nullcontext():
        assert_rows(run_url_filter(spark, pages, rules, default="block"), expected)


def test_prefix_join_spreads_hot_key_across_partitions(spark):
    keys_df = spark.range(1000).withColumn("key", F.lit("hot"))
    prefixes_df = create_literal_table(
        spark, [("h", 1), ("hot", 2), ("hotter", 3)], "key string, label int"
    )
    with force_large_table_paths(spark, 100):
        joined_df = join_matching_prefixes(keys_df, prefixes_df).withColumn(
            "task", F.spark_partition_id()
        )
        partition_counts = joined_df.groupBy("task", "labels").count().collect()
    assert all(row.labels == [1, 2] and row["count"] < 200 for row in partition_counts)


def test_handles_empty_input(spark):
    assert run_url_filter(spark, [], URL_RULES).isEmpty()
    assert_rows(
        run_url_filter(spark, [(1, "x://a/b")], []), [(1, "a", "/b", None, "allow")]
    )
