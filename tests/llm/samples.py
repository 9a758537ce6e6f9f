"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.combining import create_literal_table

# Column names that the operators use internally, included to test for name collisions.
CLASHING_COLUMNS = (
    "text_hash words line digest keep_id kept fingerprint component_id score spans n_tokens "
    "selected topic weight row named corpus _salt _right_0"
).split()


def prose(seed: int, n_words: int, syllables: str = "ka lo mi ne su ta ri po") -> str:
    rng = random.Random(seed)
    vocab = syllables.split()
    return " ".join(
        "".join(rng.choices(vocab, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return nulls, blanks, a very long text, duplicate rows and duplicate ids (from 9000 up)."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n"),
        (9003, prose(1, 30_000)),
        (9004, prose(2, 20)),
        (9004, prose(2, 20)),
        (9005, prose(3, 20)),
        (9005, prose(4, 20)),
        (None, prose(5, 20)),
        (None, prose(6, 20)),
        (9006, "ÉCOLE école \u212a 😀\u00a0x"),
    ]


def corpus(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose column name collisions."""
    extra_cols = {
        name: F.lit(f"my {name}")
        for name in CLASHING_COLUMNS
        if f"{name} " not in schema
    }
    return create_literal_table(spark, rows, schema).withColumns(extra_cols).coalesce(3)
