"""Helpers for building synthetic text and DataFrames in tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytide.session import create_small_df

SYLLABLES = (
    "an",
    "be",
    "ção",
    "di",
    "él",
    "fo",
    "gu",
    "ha",
    "ir",
    "jo",
    "ku",
    "lö",
    "mi",
    "no",
    "pa",
    "ru",
    "se",
)
# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    *(
        "doc",
        "doc_key",
        "text_hash",
        "key",
        "start",
        "spans",
        "kept",
        "rest",
        "measures",
        "n_words",
        "fingerprint",
    ),
    *(
        "root",
        "copy",
        "leaks",
        "found",
        "length",
        "row",
        "rank",
        "count",
        "shard",
        "slot",
        "size",
        "digest",
        "a.b",
    ),
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate seeded random text with few repeated words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def make_documents_df(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    return create_small_df(spark, rows, "doc_id bigint, text string").repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit(f"own {name}")
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        }
    )


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in a deterministic, null-safe order."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows) -> list:
    return sorted(rows, key=repr)
