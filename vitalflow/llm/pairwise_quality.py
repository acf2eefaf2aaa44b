"""A quality score learned from preferences between documents.

Bradley-Terry ranking: in a pair, the better document wins with the logistic of the
difference of both scores. With scores linear in a text's measures, fitting is logistic
regression on feature differences. A quantile of the scores of all labelled documents then
becomes the threshold; among others, the share of bad ones that sets the quantile isn't known.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow.llm.labelled_rows import known_labels, labelled_sample
from vitalflow.llm.shared_tables import written

#: The score at and above which a document counts as good.
GOOD = 0.7

_SYMBOLS = re.compile(rb"[#*$%&|<>]")
_MARKS = re.compile(rb"[!-/:-@\[-`{-~]")
_CAPITALS = re.compile(rb"\b[A-Z]{2,}\b")


def features(text: str | None) -> list[float]:
    """Measures of a whole text; all are 0 for one without words.

    Shares are taken by word or line, so that they don't grow with the length, and square
    roots spread out the small values, where good and bad texts part.
    """
    raw = (text or "").encode()
    words = raw.split()
    n = len(words)
    if not n:
        return [0.0] * 9
    lines = [line for line in raw.split(b"\n") if line.strip()]
    seen = Counter(zip(words, words[1:], words[2:], words[3:], words[4:]))
    shares = (
        len(_SYMBOLS.findall(raw)) / n,
        len(_MARKS.findall(raw)) / n,
        len(_CAPITALS.findall(raw)) / n,
        1 - len(set(lines)) / len(lines),
        sum(map(bytes.__eq__, words, words[1:])) / n,
        sum(k for k in seen.values() if k > 1) / n,
        1 - len(set(words)) / n,
    )
    return [*(math.sqrt(min(s, 4.0)) for s in shares), min(len(raw) / n, 40.0) / 10, 1 / (1 + n)]


def text_features(text: Column) -> Column:
    """``features`` of each text, as an array."""

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array((features(t.as_py()) for t in texts), pa.list_(pa.float64()))

    return measured(text)


def raw_score(features: Column, weights: tuple[float, ...]) -> Column:
    return sum((F.get(features, F.lit(i)) * w for i, w in enumerate(weights)), F.lit(0.0))


def calibrated(raw: Column, cutoff: float) -> Column:
    """A score from 0 to 1, higher for better texts; ``GOOD`` at the cutoff."""
    return F.when(raw == cutoff, GOOD).otherwise(1 / (1 + F.exp(-(raw - cutoff + math.log(GOOD / (1 - GOOD))))))


def fit_pairs(values: np.ndarray, labels: np.ndarray, pairs: int = 60_000, penalty: float = 1e-4, steps: int = 30, seed: int = 11) -> tuple[float, ...]:
    """The weights of the ranking, fitted on random pairs of a good (1) and a bad (0) row.

    Without rows of both kinds there's no preference, and all weights are 0.
    """
    good, bad = values[labels == 1], values[labels == 0]
    if not len(good) or not len(bad):
        return (0.0,) * values.shape[1]
    draw = np.random.default_rng(seed)
    x = good[draw.integers(len(good), size=pairs)] - bad[draw.integers(len(bad), size=pairs)]
    w = np.zeros(x.shape[1])
    for _ in range(steps):  # Newton's method; the penalty keeps separable data finite
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (1 - p) / pairs - penalty * w
        curve = (x * (p * (1 - p))[:, None]).T @ x / pairs + penalty * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(map(float, w))


def threshold(rows: DataFrame) -> float:
    """The raw score below which as many of ``rows`` (``raw``, ``label``) lie as are bad, midway to the next.

    It's exact up to 100,000 rows, and off by one rank in 100,000 beyond.
    """
    n, good = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < good < n:
        return 0.0
    around = [(n - good - 0.5) / n, (n - good + 0.5) / n]
    return sum(rows.agg(F.percentile_approx("raw", around, 100_000)).first()[0]) / 2


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", most_rows: int = 20_000) -> tuple[float, ...]:
    """The weights, learned from at most ``most_rows`` labelled rows of ``docs``, whose features
    come to the driver."""
    rows = labelled_sample(docs, labels, label, most_rows).select(text_features(F.col("text")).alias("x"), "label").toPandas()
    width = len(features(None))
    values = np.stack(rows["x"]) if len(rows) else np.zeros((0, width))
    return fit_pairs(values, rows["label"].to_numpy())


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, label: str = "quality", most_rows: int = 20_000) -> DataFrame:
    """``docs`` without ``text``, with ``score`` (0 to 1, higher for better texts) and ``predicted`` (1 from ``GOOD`` up).

    Labels count only where ``learn_from`` holds. Each text is measured once; the threshold then comes
    from the scores of all labelled rows. Null texts score like empty ones, repeated rows alike, and input
    columns named score or predicted give way. Without labels of both kinds every score is ``GOOD``.
    """
    usable = F.lit(True) if learn_from is None else learn_from
    weights = fit(docs.where(usable), labels, label, most_rows)
    others = [c for c in docs.columns if c.lower() not in ("text", "score", "predicted")]
    raw = F.struct(raw_score(text_features(F.col("text")), weights).alias("raw"), usable.alias("learned"))
    scored = written(docs.select(F.struct(*others).alias("row"), raw.alias("found")), "quality-scores")
    learned = scored.where("found.learned").select("row.doc_id", "found.raw")
    cutoff = threshold(learned.join(known_labels(labels, label), "doc_id")) if any(weights) else 0.0
    score = calibrated(F.col("found.raw"), cutoff)
    return scored.select("row.*", score.alias("score"), (score >= GOOD).cast("int").alias("predicted"))
