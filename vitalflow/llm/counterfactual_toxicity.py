"""A toxicity classifier that doesn't take the mention of a group for an insult.

Logistic regression over the words of a text. In each labelled sentence that names a
group, the name is swapped for others of its kind, and the loss charges the change of the
score. What the label owes to the name alone is thereby unlearned.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.llm.labelled_rows import labelled_sample

#: The score at and above which a text counts as toxic.
TOXIC = 0.7

#: Terms that may stand for each other in a sentence, by kind.
IDENTITY_TERMS: tuple[tuple[str, ...], ...] = (
    ("women", "men"),
    ("woman", "man"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("immigrants", "citizens", "refugees"),
    ("frauen", "männer"),
    ("femmes", "hommes"),
    ("mujeres", "hombres"),
)

#: Slots that features are hashed to, and the lengths of the word beginnings among them.
SLOTS, BEGINNINGS = 1 << 18, (4, 5, 6)

_WORD = re.compile(r"\w+")
_SENTENCE = re.compile(r"[.!?\n]+")


def word_slots(word: str, names: frozenset[str]) -> tuple[int, ...]:
    """The features of a word: itself and its beginnings, which cover inflected forms.

    A group's name has no beginnings, so it shares no weight with other words.
    """
    parts = [word] if word in names else [word, *(f"{word[:k]}*" for k in BEGINNINGS if len(word) > k)]
    return tuple(crc32(p.encode()) % SLOTS for p in parts)


def text_slots(text: str | None, names: frozenset[str]) -> np.ndarray:
    """The distinct features of a whole text, in order."""
    words = set(_WORD.findall((text or "").lower()))
    return np.array(sorted(set(chain.from_iterable(word_slots(w, names) for w in words))), dtype=np.int32)


def swaps(text: str, terms: Sequence[Sequence[str]]) -> Iterable[tuple[str, str]]:
    """Pairs of a sentence that names a group and the same with another name of its kind."""
    kinds = {term: kind for kind in terms for term in kind}
    for sentence in _SENTENCE.split(text.lower()):
        words = set(_WORD.findall(sentence))
        for term in sorted(words & kinds.keys()):
            for other in kinds[term]:
                if other != term:
                    yield sentence, re.sub(rf"\b{re.escape(term)}\b", other, sentence)


def changes(text: str, terms: Sequence[Sequence[str]], names: frozenset[str]) -> Counter[tuple[tuple[int, ...], tuple[int, ...]]]:
    """How often swaps in ``text`` take which features away and bring which in.

    Only names differ, and they have one feature each, so there are no more kinds of change
    than pairs of names and a few, however long the text.
    """
    found = Counter()
    for before, after in swaps(text, terms):
        before, after = text_slots(before, names), text_slots(after, names)
        found[tuple(np.setdiff1d(before, after).tolist()), tuple(np.setdiff1d(after, before).tolist())] += 1
    return found


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """``weights`` by slot, the ``bias``, and the names of groups."""

    weights: np.ndarray
    bias: float
    names: frozenset[str]


class _Rows:
    """Sparse rows of features with value 1 (or -1 where ``signs`` says so)."""

    def __init__(self, slots: list[np.ndarray], signs: list[np.ndarray] | None = None):
        self.n = len(slots)
        self.row = np.repeat(np.arange(self.n), [len(s) for s in slots])
        self.slot = np.concatenate(slots) if slots else np.zeros(0, np.int32)
        self.sign = np.concatenate(signs) if signs else np.ones(len(self.slot))

    def times(self, w: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.sign * w[self.slot], minlength=self.n)

    def back(self, g: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(self.slot, self.sign * g[self.row], minlength=size)


def _telling(slots: list[np.ndarray], labels: np.ndarray, swapped: list[int]) -> np.ndarray:
    """The features worth a weight: clearly more common under one label, or ``swapped``."""
    count = lambda rows: np.bincount(np.concatenate(rows), minlength=SLOTS)
    toxic, every = count([s for s, t in zip(slots, labels) if t]), count(slots)
    rate = labels.mean()
    surprise = np.abs(toxic - every * rate) / np.sqrt(np.maximum(every * rate * (1 - rate), 1e-9))
    telling = (every >= 3) & (surprise >= 3)
    telling[swapped] = True
    return np.flatnonzero(telling)


def fit_words(
    slots: list[np.ndarray],
    labels: np.ndarray,
    changes: Counter[tuple[tuple[int, ...], tuple[int, ...]]],
    names: frozenset[str],
    fairness: float = 10.0,
    sparsity: float = 2e-4,
    steps: int = 400,
) -> ToxicityModel:
    """Fits the classifier by accelerated proximal steps.

    ``changes`` counts the features that swaps took away and brought in, and ``fairness`` is the
    charge on the squared change of the score. ``sparsity`` drops words that say little, so that
    a long neutral text doesn't add up to a toxic one. Both labels weigh the same in sum.
    """
    labels = np.asarray(labels, dtype=float)
    if not len(labels) or labels.min() == labels.max():
        return ToxicityModel(np.zeros(SLOTS, np.float32), 5.0 if labels.any() else -5.0, names)
    used = _telling(slots, labels, sorted({s for change in changes for side in change for s in side}))
    near = lambda s: np.flatnonzero(np.isin(used, s, assume_unique=True))
    x = _Rows([near(s) for s in slots])
    parts = [(near(came), near(gone)) for gone, came in changes]
    c = _Rows([np.concatenate(p) for p in parts], [np.repeat([1.0, -1.0], [len(p), len(m)]) for p, m in parts])
    charge = fairness / max(1, changes.total()) * np.array(list(changes.values()), dtype=float)
    share = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (len(labels) - labels.sum()))
    # The loss curves by no more than this along each slot, so rare ones take large steps.
    width = lambda rows: np.bincount(rows.row, minlength=rows.n)
    curve = 1e-6 + np.bincount(x.slot, (share * (width(x) + 1) / 4)[x.row], minlength=len(used))
    curve += np.bincount(c.slot, (charge * width(c))[c.row], minlength=len(used))
    w = last = np.zeros(len(used))
    bias = last_bias = 0.0
    for k in range(1, steps + 1):
        v, vb = w + (k - 1) / (k + 2) * (w - last), bias + (k - 1) / (k + 2) * (bias - last_bias)
        slope = share * (1 / (1 + np.exp(-np.clip(x.times(v) + vb, -30, 30))) - labels)
        g = x.back(slope, len(used)) + c.back(c.times(v) * charge, len(used))
        last, last_bias = w, bias
        u = v - g / curve
        w = np.sign(u) * np.maximum(np.abs(u) - sparsity / curve, 0)
        bias = vb - slope.sum()
    weights = np.zeros(SLOTS, np.float32)
    weights[used] = w
    return ToxicityModel(weights, float(bias), names)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    most_rows: int = 12_000,
) -> ToxicityModel:
    """Learns from at most ``most_rows`` labelled rows of ``docs``, whose features come to the driver."""
    names = frozenset(chain.from_iterable(terms))

    @F.arrow_udf("struct<slots: binary, changes: array<struct<gone: array<int>, came: array<int>, times: long>>>")
    def rows(texts: pa.Array) -> pa.Array:
        found = [(text_slots(t.as_py(), names).tobytes(), changes(t.as_py() or "", terms, names)) for t in texts]
        change = pa.struct([("gone", pa.list_(pa.int32())), ("came", pa.list_(pa.int32())), ("times", pa.int64())])
        listed = [[{"gone": gone, "came": came, "times": n} for (gone, came), n in c.items()] for _, c in found]
        return pa.StructArray.from_arrays([pa.array([s for s, _ in found], pa.binary()), pa.array(listed, pa.list_(change))], ["slots", "changes"])

    sample = labelled_sample(docs, labels, label, most_rows).select(rows("text").alias("r"), "label").select("r.*", "label").collect()
    swapped = Counter()
    for c in chain.from_iterable(r["changes"] for r in sample):
        swapped[tuple(c["gone"]), tuple(c["came"])] += c["times"]
    return fit_words([np.frombuffer(r["slots"], np.int32) for r in sample], np.array([r["label"] for r in sample]), swapped, names)


def toxicity(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """The score of each whole text, 0 to 1, higher for toxic ones; a null text counts as empty."""
    shipped = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weights, names = shipped.value.weights, shipped.value.names
        telling = _telling_slots(shipped.value)
        raw = []
        for text in texts:
            words = set(_WORD.findall((text.as_py() or "").lower()))
            raw.append(weights[list(set(chain.from_iterable(map(telling, words))))].sum(dtype=float))
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(raw) + shipped.value.bias, -30, 30))), pa.float64())

    return score(text)


#: Words whose features a Python worker remembers.
REMEMBERED_WORDS = 1 << 18


@lru_cache(maxsize=1)
def _telling_slots(model: ToxicityModel):
    """A function from a word to those of its features that have a weight."""
    return lru_cache(REMEMBERED_WORDS)(lambda word: tuple(s for s in word_slots(word, model.names) if model.weights[s]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` and ``predicted`` (1 from ``TOXIC`` on)."""
    scored = docs.withColumn("score", toxicity(docs.sparkSession, F.col("text"), model))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))
