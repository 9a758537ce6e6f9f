"""Record linkage for duplicates that exact keys miss, using shared contacts and fuzzy matching."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.domain import IDENTITY_COLUMNS
from shoplens.execution import store
from shoplens.operators.combining import lookup
from shoplens.operators.components import group_by_shared_keys


def linked_accounts(users: DataFrame) -> DataFrame:
    """Group users by shared email or phone, returning each ``id`` with its group's ID and size.

    Links are transitive, and the group ID is the smallest user ID in the group. Emails must contain
    '@' and phone numbers must be non-empty; placeholder values link like any other value.
    """
    known_users = users.where("id IS NOT NULL").withColumn(
        "node", F.col("id").cast("bigint")
    )
    email = F.col("email")
    phone = F.col("phone_number")
    contacts = F.array(F.when(email.contains("@"), email), F.when(phone != "", phone))
    contact_keys = known_users.select(
        "node", F.posexplode(contacts).alias("kind", "contact")
    )
    groups = group_by_shared_keys(
        contact_keys.where("contact IS NOT NULL"), ["kind", "contact"]
    )
    return (
        known_users.select("node")
        .distinct()
        .join(groups, "node", "left")
        .selectExpr(
            "node AS id",
            "coalesce(group_id, node) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def _normalize_text(name: str) -> Column:
    """Apply NFKC normalization and case folding and remove whitespace; return null if empty."""

    @F.pandas_udf("string")
    def nfkc_casefold(text: pd.Series) -> pd.Series:
        return text.astype("string").str.normalize("NFKC").str.casefold()

    return F.nullif(F.regexp_replace(nfkc_casefold(name), r"(?U)\s+", ""), F.lit(""))


def fuzzy_duplicate_users(users: DataFrame) -> DataFrame:
    """Return the rows of users who appear under multiple spellings of their name or email.

    Case, whitespace and Unicode form are ignored. Two identities match if two of user name, full
    name and email are equal and the third differs by at most one edit: an insertion, deletion,
    substitution or adjacent transposition. An identity whose third field is null matches the first
    one that has it. Matches are transitive. ``person`` is the smallest ``row_order`` in the group,
    and ``n_spellings`` is its number of distinct exact identities.

    Symmetric deletion avoids pairwise comparison: two strings count as one edit apart if deleting
    at most one character from each makes them equal, so the deletion variants serve as match keys.
    """
    identities = store(
        users.groupBy(*IDENTITY_COLUMNS)
        .agg(F.min("row_order").alias("node"))
        .withColumn("folded", F.array(*map(_normalize_text, IDENTITY_COLUMNS)))
    ).df
    # One row per identity and fuzzy field; the blocking key `block` hashes the two exact fields.
    blocked_fields = (
        identities.select(
            "node", "folded", F.posexplode("folded").alias("field", "text")
        )
        .withColumn("fixed", F.expr("filter(folded, (other, place) -> place != field)"))
        .where("fixed[0] IS NOT NULL AND fixed[1] IS NOT NULL")
        .selectExpr("node", "text", "fixed", "xxhash64(field, fixed) AS block")
    )
    candidate_blocks = (
        blocked_fields.groupBy("block")
        .agg(
            F.count("*").alias("spellings"),
            F.min(F.when(F.col("text").isNotNull(), F.col("node"))).alias(
                "first_complete"
            ),
        )
        .where("spellings > 1")
    )
    deletion_variants = F.expr(
        """CASE WHEN text IS NULL THEN array(string(NULL)) ELSE concat(
            transform(sequence(0, length(text)), cut -> left(text, cut) || substr(text, cut + 2)),
            if(node = first_complete, array(string(NULL)), array())) END"""
    )
    match_keys = (
        lookup(blocked_fields, candidate_blocks, ["block"], "inner")
        .withColumn("variant", F.explode(deletion_variants))
        .selectExpr(
            "node", "block", "xxhash64(variant IS NULL, variant, fixed) AS variant"
        )
    )
    clusters = identities.join(
        group_by_shared_keys(match_keys, ["block", "variant"]), "node"
    )
    return lookup(
        users.select("row_order", "id", *IDENTITY_COLUMNS),
        clusters.selectExpr(
            *IDENTITY_COLUMNS, "group_id AS person", "group_size AS n_spellings"
        ),
        IDENTITY_COLUMNS,
        "inner",
    )
