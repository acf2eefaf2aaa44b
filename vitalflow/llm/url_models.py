"""Judges URLs by rules for hosts and paths, and all others by how alike they are to those judged.

Two character models, of the URLs that rules allow and of those they block, give each next
character a probability from up to three characters before it. Contexts that were seen seldom
lean on shorter ones. The mean difference of both log-likelihoods by character is the score;
the cutoff is where the fewest URLs that the models haven't counted fall on the wrong side.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow.llm.text_measures import bound
from vitalflow.llm.word_hashes import slices

#: A rule is a verdict and a host with the start of a path. It also fits the host's subdomains.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)

#: Characters before the next one that the models look at.
ORDER = 3

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_MARKS = "/.-_?=&%:#~+"


def _symbols() -> np.ndarray:
    """The symbol of each byte: 0 for the ends of a URL and byte 0, 1 for bytes not listed.

    Case doesn't matter, and all digits are one symbol: numbers in URLs mostly count pages.
    """
    table = np.ones(256, np.int64)
    for symbol, alike in enumerate([*map("".join, zip(_CAPITALS, _SMALL)), "0123456789", *_MARKS], 2):
        table[list(alike.encode())] = symbol
    table[0] = 0
    return table


SYMBOLS = _symbols()
KINDS = int(SYMBOLS.max()) + 1

#: URLs of about so many bytes are looked at together, and one out of CHECKED sets the cutoff.
BYTES_AT_ONCE, CHECKED = 1 << 22, 5


def url_parts(url: Column) -> Column:
    """``host`` and ``path`` of a URL; both are empty without ``://``."""
    text = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(text, "://([^/?#]*)", 1), _CAPITALS, _SMALL)
    return F.struct(host.alias("host"), F.regexp_extract(text, "://[^/?#]*([^?#]*)", 1).alias("path"))


def fitting_rule(parts: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """``rule`` and its ``verdict``, of the longest rule that fits the URL; null if none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = rule.partition("/")
        fits = ((parts["host"] == host) | parts["host"].endswith(f".{host}")) & parts["path"].startswith(slash + path)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _runs(urls: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The numbers of all runs of ORDER + 1 symbols in some URLs, and which is each URL's first.

    ORDER ends stand before a URL, and one end behind it counts as its last symbol.
    """
    raw = urls.cast(pa.binary()).fill_null(b"")
    for part in slices(pc.binary_length(raw).to_numpy(), BYTES_AT_ONCE):
        rows, ends = raw[part.start : part.stop].to_pylist(), bytes(ORDER)
        symbols = SYMBOLS[np.frombuffer(ends + ends.join(rows) + ends, np.uint8)]
        runs = sum(symbols[ORDER - k : len(symbols) - k] * KINDS**k for k in range(ORDER + 1))
        sizes = np.fromiter(map(len, rows), np.int64, len(rows)) + 1
        first = np.cumsum(sizes) - sizes
        # Between two URLs lie ORDER ends; only the first of them is foretold.
        yield runs[np.arange(sizes.sum()) + np.repeat(np.arange(len(rows)) * (ORDER - 1), sizes)], first


@dataclass(frozen=True)
class UrlModel:
    """``ratios`` holds, for every run of symbols, the log-likelihood of its last one among
    allowed URLs less that among blocked ones; ``cutoff`` is the least score of an allowed URL."""

    ratios: np.ndarray
    cutoff: float

    def score(self, urls: pa.Array) -> np.ndarray:
        found = [np.add.reduceat(self.ratios[runs], first) / np.diff(np.append(first, len(runs))) for runs, first in _runs(urls)]
        return np.concatenate(found) if found else np.zeros(0)


def smoothed(counts: np.ndarray) -> np.ndarray:
    """The probability of each symbol after each context of ORDER ones.

    Witten-Bell smoothing: the more kinds of symbols follow a context, for its count, the more
    weight the context without its first symbol gets.
    """
    likely = np.full(KINDS, 1 / KINDS)
    for size in range(ORDER + 1):
        seen = counts.sum(axis=tuple(range(ORDER - size)))
        total, kinds = seen.sum(-1, keepdims=True), (seen > 0).sum(-1, keepdims=True)
        likely = np.where(total > 0, (seen + kinds * likely) / np.maximum(total + kinds, 1), likely)
    return likely


def fit(urls: DataFrame) -> UrlModel:
    """Learns from ``urls``, rows of ``url`` and ``allowed`` (boolean), all of them.

    A fifth of the URLs, by hash, only sets the cutoff. Runs and scores are counted in Spark; the
    driver gets at most KINDS ** (ORDER + 1) numbers for each verdict. Without URLs of both
    verdicts nothing tells them apart: every score is then 0, and passes.
    """
    checked = F.pmod(F.xxhash64("url"), F.lit(CHECKED)) == 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, KINDS ** (ORDER + 1)), np.int64)
        for batch in batches:
            for allowed in (0, 1):
                for runs, _ in _runs(batch.column("url").filter(pc.equal(batch.column("allowed"), bool(allowed)))):
                    found, n = np.unique(runs, return_counts=True)
                    total[allowed, found] += n
        for allowed in (0, 1):
            found = np.flatnonzero(total[allowed])
            yield pa.RecordBatch.from_pydict({"allowed": pa.array([bool(allowed)] * len(found), pa.bool_()), "run": found.astype(np.int32), "n": total[allowed, found]})

    urls = urls.select("url", "allowed").where(F.col("allowed").isNotNull())
    counted = urls.where(~checked).mapInArrow(count, "allowed boolean, run int, n long").groupBy("allowed", "run").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((2, KINDS ** (ORDER + 1)))
    counts[counted["allowed"].to_numpy().astype(int), counted["run"].to_numpy()] = counted["n"].to_numpy()
    if not counts.any(axis=1).all():
        return UrlModel(np.zeros(KINDS ** (ORDER + 1), np.float32), 0.0)
    blocked, allowed = (np.log(smoothed(c.reshape((KINDS,) * (ORDER + 1)))) for c in counts)
    model = UrlModel((allowed - blocked).ravel().astype(np.float32), 0.0)
    steps = urls.where(checked).select("allowed", F.round(url_score(F.col("url"), model) * 1000).cast("int").alias("step"))
    shares = steps.groupBy("step").agg(F.count_if("allowed").alias("allowed"), F.count_if(~F.col("allowed")).alias("blocked"))
    return UrlModel(model.ratios, _cutoff(shares.orderBy("step").toArrow()))


def _cutoff(steps: pa.Table) -> float:
    """The score, in steps of 0.001, below which most blocked and fewest allowed URLs lie, by share."""
    allowed, blocked, step = (steps[c].to_numpy().astype(float) for c in ("allowed", "blocked", "step"))
    if not allowed.sum() or not blocked.sum():
        return 0.0
    below = lambda n: np.append(0, np.cumsum(n)) / n.sum()
    gain = below(blocked) - below(allowed)
    best = np.flatnonzero(gain == gain.max())
    edges = np.concatenate([step[:1] - 1, (step[1:] + step[:-1]) / 2, step[-1:] + 1])
    return float(edges[best[len(best) // 2]]) / 1000


def url_score(url: Column, model: UrlModel) -> Column:
    """The mean log-likelihood difference by character; null URLs score like empty ones."""

    @F.arrow_udf("double")
    def scored(urls: pa.Array) -> pa.Array:
        return pa.array(model.score(urls).astype(float))

    return scored(url)


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``pages`` with host, path, rule and verdict (``allow`` or ``block``) for every ``url``.

    The longest rule that fits decides. Other URLs are judged by models of those that rules
    decide. Input columns with these four names give way. Null URLs count as empty ones, and
    repeated rows are judged alike.
    """
    place = url_parts(F.col("url"))
    decided = bound(place, lambda p: F.struct(p["host"].alias("host"), p["path"].alias("path"), fitting_rule(p, rules).alias("found")))
    known = pages.select("url", decided["found"]["verdict"].alias("verdict")).where(F.col("verdict").isNotNull())
    model = fit(known.select("url", (F.col("verdict") == "allow").alias("allowed")))
    likely = F.when(url_score(F.col("url"), model) >= model.cutoff, "allow").otherwise("block")
    new = {"host": decided["host"], "path": decided["path"], "rule": decided["found"]["rule"], "verdict": F.coalesce(decided["found"]["verdict"], likely)}
    return pages.select(*(pages[c] for c in pages.columns if c.lower() not in new), *(v.alias(c) for c, v in new.items()))
