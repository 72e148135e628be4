"""Helpers for generating synthetic text and small document DataFrames."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reviewmart.operators.frames import create_report_df

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "Kept",
    "whole",
    "original",
    "digest",
    "spans",
    "leaks",
    "ids",
    "block",
    "position",
    "a.b",
)


def random_words(
    num_words: int, seed: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    ]


def random_text(num_words: int, seed: int, alphabet: str = "abcdefghijklmnop") -> str:
    return " ".join(random_words(num_words, seed, alphabet))


def frame(
    spark: SparkSession,
    rows: Sequence[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame from the rows, with an extra column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return create_report_df(spark, rows, schema).select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
