"""Small documents made up for the tests, odd ones included, and plain statements of results."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: list[str | None], sources: list[str | None] | None = None, extra: bool = False) -> DataFrame:
    """Documents numbered from 0. ``extra`` adds columns named like those operators make."""
    rows = [(i, t, "en", (sources or ["web"] * len(texts))[i], len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    return docs.selectExpr("*", "1 AS n", "'x' AS words", "2 AS size", "3 AS item", "4 AS places", "5 AS row") if extra else docs


def prose(seed: int, words: int, vocabulary: int = 2000) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))


def odd_texts() -> list[str | None]:
    """Null, empty and blank texts, copies, near copies, a shared passage and a very long text."""
    base, passage = prose(1, 200), prose(2, 40)
    near = base.split()
    near[100] = "changed"
    return [
        base, None, "", " \t\n", "one two", "one two", "One TWO", base, " ".join(near), base.upper(),
        prose(3, 50) + " " + passage, passage + "\n" + prose(4, 50), prose(5, 30_000), "la " * 500, "é ß # $ 漢字",
        prose(6, 12), passage, " ".join(near[:190]),
    ]
