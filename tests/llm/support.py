"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import row_multiset, make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "It's 2024:  naïve café, 東京タワー。 😀\n\n  <|endoftext|>\x00\x1c \u00a0end  ",
    "a\u2003b \u0085 É é\r\n",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of random words. Different seeds produce almost disjoint vocabularies."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(3, 7)))
        for _ in range(num_words)
    ]
    return " ".join(
        f"{word}." if i % 12 == 11 else word for i, word in enumerate(words)
    )


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add the given columns, plus others whose names could collide with an operator's internal columns."""
    default_names = (
        "id",
        "key",
        "found",
        "digest",
        "node",
        "token",
        "lines",
        "version",
        "signals",
        "others",
        "a.b",
        "c`d",
    )
    return df.withColumns(
        {name: F.lit("mine") for name in (*default_names, *extra_names)}
    )


def query_row_multiset(data_dir: str, sql: str):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return row_multiset(connection.sql(sql).fetchall())
