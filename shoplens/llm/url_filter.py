"""URL filtering with allow and block rules on hosts and paths.

With its labels reversed, a host is a prefix of all its subdomains: ``com.example.`` is a prefix of
``com.example.www.``. One range join matches each URL to the rules for its host and parent domains,
and a second matches path prefixes. Neither side is broadcast, so the rule set can be any size.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.prefix_join import join_matching_prefixes

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_PAGE_COLUMNS = ["page_id", "host", "path"]


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return the ``host``, ``path``, matching ``rule`` and ``verdict`` for each ``page_id``'s URL.

    The host is the part of ``url`` from the first ``://`` to the next ``/``, ``?`` or ``#``, with
    A-Z lowercased. The path runs from there to the next ``?`` or ``#``. Both are empty if the URL
    is null or has no ``://``.

    A rule (see ``RULE_SCHEMA``) matches its host and all subdomains when its path is a prefix of
    the URL's path. The longest rule wins; ties go to the longer host, then to block over allow. If
    no rule matches, ``rule`` is null and the verdict is ``default``. A null rule path matches every
    path, and rules with a missing host or an unknown verdict are ignored. Rows are deduplicated on
    id, host and path. Long URLs are not truncated, other columns are ignored, and an empty
    ``pages`` produces empty output.
    """
    rules = rules.select(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    ).filter((F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK))
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parsed_urls = pages.select(
        "page_id",
        _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    ).distinct()

    host_matches = join_matching_prefixes(
        parsed_urls.withColumn("key", _reverse_host("host")),
        rules.select(
            _reverse_host("host").alias("key"), _reverse_host("host").alias("label")
        ).distinct(),
    ).select(*_PAGE_COLUMNS, F.explode_outer("labels").alias("rule_host"))

    # Structs compare field by field, and "block" sorts after "allow".
    precedence = F.struct(
        (F.length("host") + F.length("path")).alias("length"),
        F.length("host").alias("host_length"),
        "verdict",
        F.concat("host", "path").alias("rule"),
    )
    rule_matches = join_matching_prefixes(
        host_matches.select(
            *_PAGE_COLUMNS, _path_key(F.coalesce("rule_host", F.lit("")))
        ),
        rules.select(
            _path_key(_reverse_host("host")), precedence.alias("label")
        ).distinct(),
    )
    return (
        rule_matches.groupBy(*_PAGE_COLUMNS)
        .agg(F.max(F.array_max("labels")).alias("winner"))
        .select(*_PAGE_COLUMNS, "winner.rule", "winner.verdict")
        .fillna({"verdict": default})
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _reverse_host(host_col: str) -> Column:
    """Reverse a host's labels. The trailing dot stops ``com.example.`` matching ``com.examples.``."""
    return F.concat(F.array_join(F.reverse(F.split(host_col, r"\.")), "."), F.lit("."))


def _path_key(reversed_host: Column) -> Column:
    """Build the path join key. Hosts contain no slash, so keys of different hosts cannot collide."""
    return F.concat(reversed_host, F.lit("/"), "path").alias("key")
