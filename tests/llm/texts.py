"""Small test corpora and DataFrame helpers. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two WORDS",
    "12 345 !?",
    "ÉCOLE Straße İstanbul ΟΔΟΣ e\u0301 no\u00a0break\u2003wide \x1c\x85 nul\0byte",
    "漢字 かな 🙂 🙂 🙂 🙂",
    "same same same same same same same same",
    "line\nline\r\nline\n\n \nline\n",
    "x" * 70_000,
]


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ne su ta ri po ve du sha ul"
) -> str:
    """Generate synthetic text from Zipf-weighted syllables, listed from most to least frequent."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    weights = [1 / rank for rank in range(1, len(syllable_list) + 1)]
    return " ".join(
        "".join(rng.choices(syllable_list, weights, k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with sequential ``doc_id`` values starting at 0."""
    return make_df(spark, enumerate(texts))


def make_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    return spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 2), schema)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the given columns plus one whose name requires quoting, each with its own name as a literal value."""
    return df.select("*", *(F.lit(name).alias(name) for name in (*names, "odd.name")))


def by_id(df: DataFrame) -> dict[int, Row]:
    return {row[0]: row for row in df.collect()}
