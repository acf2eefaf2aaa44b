"""Exact Jaccard similarity join on word shingles with adaptive multi-match prefixes.

Shingles are ordered rare ones first. Two texts that are similar enough share at least k
shingles among the first few of both, if each text's prefix is long enough for k. A text
whose prefix would find many candidates gets a longer prefix and a larger k; a pair must
share the smaller k of its two texts before their whole sets are compared.

Equal sets are one class and join once. Members of a large group of near copies are first
compared with a few of them only; what is connected by then needs no further comparison.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from vitalflow.llm.components import components
from vitalflow.llm.shared_tables import written
from vitalflow.llm.word_hashes import hash_runs, hash_words, slices

#: Words in a shingle, and the similarity of linked texts in percent.
SHINGLE, PERCENT = 5, 80

#: Slots in which shingles are counted to estimate how common each is. Their number decides
#: how well the order is known, never the result.
SLOTS, BLOCK = 1 << 22, 1 << 16

#: Most shared prefix shingles asked for, and the cost of comparing a pair in looked-up rows.
MOST_MATCHES, PAIR_COST = 6, 20

#: Texts of a group with which all others are compared first.
HUBS = 4

_TEXT_BYTES = 6 << 20


def shingle_sets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts, text by text, and which text each is of.

    A text of fewer words than a shingle has its whole sequence as one; one without words
    has none.
    """
    found = [(t or "").encode().lower().split() for t in texts]
    sizes = np.array([len(f) for f in found], dtype=np.int64)
    text = np.repeat(np.arange(len(found)), sizes)
    runs = hash_runs(hash_words([w for f in found for w in f]), SHINGLE)
    inside = text[: len(runs)] == text[SHINGLE - 1 :][: len(runs)]
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE))
    whole = np.array([xxh3_64_intdigest(b" ".join(found[i]), seed=1) for i in short], dtype=np.uint64)
    shingles, text = np.append(runs[inside], whole), np.append(text[: len(runs)][inside], short)
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.append(True, (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1]))[: len(order)]
    return shingles[new], text[new]


def signatures(shingles: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Size and two 64-bit sums of each text's set; equal sets have equal ones."""
    sizes = np.bincount(text, minlength=texts)
    ends = np.cumsum(sizes)
    sums = []
    for factor in (0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9):
        mixed = shingles * np.uint64(factor)
        mixed = np.cumsum((mixed ^ (mixed >> np.uint64(31))) * np.uint64(factor), dtype=np.uint64)
        up_to = np.append(np.uint64(0), mixed)
        sums.append((up_to[ends] - up_to[ends - sizes]).view(np.int64))
    return sizes, *sums


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, list[str | None]]]:
    """Ids and texts of a batch, a few megabytes at a time."""
    ids, sizes = batch.column(0).to_numpy(), pc.binary_length(batch.column(1)).fill_null(0).to_numpy()
    for part in slices(sizes, _TEXT_BYTES):
        yield ids[part], batch.column(1)[part.start : part.stop].to_pylist()


def _surveyed(docs: DataFrame) -> DataFrame:
    """Size and signature of every text, and each task's counts of shingles by slot."""
    names = ["doc_id", "n", "high", "low", "block", "counts"]
    kinds = [pa.int64()] * 5 + [pa.binary()]

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for ids, texts in _pieces(batch):
                shingles, text = shingle_sets(texts)
                counts += np.bincount((shingles & np.uint64(SLOTS - 1)).astype(np.int64), minlength=SLOTS)
                columns = [ids, *signatures(shingles, text, len(texts)), None, None]
                yield pa.RecordBatch.from_arrays([pa.nulls(len(ids), k) if c is None else pa.array(c, k) for c, k in zip(columns, kinds)], names)
        blocks = [zlib.compress(b.tobytes(), 1) for b in counts.reshape(-1, BLOCK)]  # mostly zeros
        columns = [pa.nulls(len(blocks), k) for k in kinds[:4]] + [pa.array(range(len(blocks)), pa.int64()), pa.array(blocks, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names)

    return docs.mapInArrow(survey, "doc_id long, n long, high long, low long, block long, counts binary")


def _commonness(surveyed: DataFrame) -> np.ndarray:
    """How common the shingles of each slot are, in quarter powers of two, one byte each."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, block = np.zeros(BLOCK, np.int64), None
        for batch in batches:
            block = batch.column("block")[0]
            for counts in batch.column("counts"):
                total += np.frombuffer(zlib.decompress(counts.as_buffer()), np.int64)
        level = np.round(4 * np.log2(total + 1.0)).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array([block.as_py()], pa.int64()), pa.array([level.tobytes()], pa.binary())], ["block", "level"])

    levels = surveyed.where("block IS NOT NULL").select("block", "counts").groupBy("block").applyInArrow(add, "block long, level binary").collect()
    found = np.zeros(SLOTS, np.uint8)
    for row in levels:
        found[row["block"] * BLOCK : (row["block"] + 1) * BLOCK] = np.frombuffer(row["level"], np.uint8)
    return found


def prefix(common: np.ndarray) -> tuple[int, int]:
    """Length of the prefix and matches asked for, given the sorted estimates of a text's shingles.

    With k matches asked for, the prefix has k - 1 shingles more than for one, looks up as
    many rows as they're common, and leaves at most a k-th of these as pairs to compare.
    """
    n = len(common)
    base = n - -(-PERCENT * n // 100)
    matches = np.arange(1, min(MOST_MATCHES, n - base) + 1)
    looked_up = np.cumsum(common[: base + len(matches)])[base:]
    k = int(matches[np.argmin(looked_up * (1 + PAIR_COST / matches))])
    return base + k, k


def _prefixes(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """The prefix of every text, one row for each shingle: shingle, its place, doc_id, matches."""
    levels = docs.sparkSession.sparkContext.broadcast(common)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in _pieces(batch):
                shingles, text = shingle_sets(texts)
                sizes, high, low = signatures(shingles, text, len(texts))
                level = levels.value[(shingles & np.uint64(SLOTS - 1)).astype(np.int64)]
                order = np.lexsort((shingles, level, text))
                shingles, estimates = shingles[order].view(np.int64), 2.0 ** (level[order] / 4)
                starts = np.cumsum(sizes) - sizes
                # Of equal sets among these texts, the one with the smallest id speaks for all.
                same = np.lexsort((ids, low, high, sizes))
                new = np.append(True, (high[same][1:] != high[same][:-1]) | (low[same][1:] != low[same][:-1]))[: len(same)]
                rows = [(i, *prefix(estimates[starts[i] : starts[i] + sizes[i]])) for i in same[new] if sizes[i]]
                if rows:
                    which, length, matches = map(np.array, zip(*rows))
                    cut = np.concatenate([shingles[starts[i] : starts[i] + p] for i, p, _ in rows])
                    places = np.concatenate([np.arange(p, dtype=np.int32) for p in length])
                    yield pa.RecordBatch.from_arrays([pa.array(cut), pa.array(places), pa.array(np.repeat(ids[which], length)), pa.array(np.repeat(matches, length).astype(np.int32))], ["shingle", "place", "doc_id", "matches"])

    return docs.mapInArrow(cut, "shingle long, place int, doc_id long, matches int")


@lru_cache(maxsize=256)
def _set(text: str) -> np.ndarray:
    return shingle_sets([text])[0]


def similar(left: Column, right: Column) -> Column:
    """Whether two whole texts' sets reach the similarity, counted exactly."""

    @F.arrow_udf("boolean")
    def compare(lefts: pa.Array, rights: pa.Array) -> pa.Array:
        verdicts = []
        for a, b in zip(lefts, rights):
            a, b = _set(a.as_py()), _set(b.as_py())
            shared = len(np.intersect1d(a, b, assume_unique=True))
            verdicts.append(100 * shared >= PERCENT * (len(a) + len(b) - shared))
        return pa.array(verdicts, pa.bool_())

    return compare(left, right)


def _prefix_length(n: str, matches: str) -> Column:
    """The number of shingles that ``prefix`` gives a text of ``n`` shingles."""
    return F.col(n) - F.ceil(F.lit(PERCENT) * F.col(n) / 100) + F.col(matches)


def _with_company(entries: DataFrame) -> DataFrame:
    """The prefix shingles that several sets have, with the number of these sets, ``texts``, and
    of such shingles before each in its set, ``met``.

    A shingle that stands before a common one of two texts is in both prefixes or in one
    text only. So a text shares at most ``met`` shingles before this one, and where too
    few are left for any text, the row goes.
    """
    texts = entries.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    before = Window.partitionBy("item").orderBy("place")
    met = entries.join(texts, "shingle").withColumn("met", F.row_number().over(before) - 1)
    return met.where(100 * (F.col("met") + F.col("n") - F.col("place")) >= PERCENT * F.col("n"))


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those pairs (a, b) whose texts are similar."""
    named = lambda side: texts.select(F.col("item").alias(side), F.col("text").alias(f"{side}_text"))
    return pairs.join(named("b"), "b").join(named("a"), "a").where(similar(F.col("a_text"), F.col("b_text"))).select("a", "b")


def _could_link(overlap: Column, sizes: Column) -> Column:
    """Whether sets of ``sizes`` in sum are similar enough with ``overlap`` shingles in common."""
    return (100 + PERCENT) * overlap >= PERCENT * sizes


def _met(x: str, y: str) -> dict[str, Column]:
    """What two texts' rows of one shingle say: the pair, matches needed, sizes in sum, and how
    many shingles both have at most after and before this one."""
    after = lambda t: F.col(f"{t}.n") - F.col(f"{t}.place") - 1
    return {
        "a": F.least(f"{x}.item", f"{y}.item"),
        "b": F.greatest(f"{x}.item", f"{y}.item"),
        "needed": F.least(f"{x}.matches", f"{y}.matches"),
        "sizes": F.col(f"{x}.n") + F.col(f"{y}.n"),
        "after": F.least(after(x), after(y)),
        "before": F.least(f"{x}.met", f"{y}.met"),
    }


def _candidates(x: DataFrame, y: DataFrame, apart: Column, every_match: bool) -> DataFrame:
    """Pairs (a, b) of rows of ``x`` and ``y`` at one shingle that may be similar.

    Both texts have their shingles in the same order, so those before the first common one
    are in one text only. ``every_match`` says that all common prefix shingles are met;
    then those between two matches count as missing as well. Of similar texts, the first
    matches up to the number needed are always met, and further ones without a gap.
    """
    row = _met("x", "y")
    possible = _could_link(F.least(row["before"] + 1, row["needed"]) + row["after"], row["sizes"])
    rows = x.alias("x").join(y.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & apart & possible)
    pairs = rows.select(*(c.alias(name) for name, c in row.items())).groupBy("a", "b", "needed", "sizes")
    pairs = pairs.agg(F.count("*").alias("shared"), F.max("after").alias("first"), F.min("after").alias("last"))
    most = F.col("first") + 1
    if every_match:
        most = F.least(most, F.col("shared") + F.col("last"))
    return pairs.where((F.col("shared") >= F.col("needed")) & _could_link(most, F.col("sizes"))).select("a", "b")


def similarity_classes(docs: DataFrame) -> DataFrame:
    """Groups of similar texts: doc_id, n_shingles and component_id for every row of ``docs``.

    component_id is the smallest doc_id that links reach. Texts without words link with
    nothing; null texts count as such. Rows with a null id get their n_shingles and a null
    component, and link with nothing. Repeated rows each get a row.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    surveyed = written(_surveyed(docs), "shingle-survey")
    sized = surveyed.where("block IS NULL").select("doc_id", "n", "high", "low")
    filled = sized.where("n > 0 AND doc_id IS NOT NULL")
    classes = filled.groupBy("n", "high", "low").agg(F.min("doc_id").alias("item"))
    members = written(filled.join(classes, ["n", "high", "low"]).select("doc_id", "item", "n").distinct(), "equal-sets")

    prefixes = written(_prefixes(docs.where("doc_id IS NOT NULL"), _commonness(surveyed)), "prefixes")
    shared = prefixes.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1").select("shingle")
    entries = prefixes.join(shared, "shingle").join(members, "doc_id").select("shingle", "place", "item", "n", "matches").distinct()
    entries = written(_with_company(written(entries, "prefixes-of-sets")), "shared-prefixes")
    suspects = entries.select("item").distinct()
    texts = written(docs.join(suspects, docs["doc_id"] == suspects["item"], "left_semi").select(F.col("doc_id").alias("item"), "text").dropDuplicates(["item"]), "suspects")

    # The less a copy was edited, the more of its prefix others have, and the more are similar to it.
    central = entries.groupBy("item").agg((F.sum(F.log2("texts")) / F.max(_prefix_length("n", "matches"))).alias("central"))
    first = Window.partitionBy("shingle").orderBy(F.desc("central"), "item")
    hubs = entries.join(central, "item").withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= HUBS)
    near_hubs = _candidates(hubs, entries, F.col("x.item") != F.col("y.item"), every_match=False)
    near_hubs = written(_linked(near_hubs, texts), "hub-links")
    reached = written(components(near_hubs), "hub-components")

    # What is left to compare shares a shingle across components. The largest component at
    # a shingle meets only the others there, so a connected group isn't paired with itself.
    placed = entries.join(reached, "item", "left").withColumn("component", F.coalesce("component", "item"))
    placed = written(placed, "placed-prefixes")
    at = placed.groupBy("shingle", "component").agg(F.count("*").alias("size"))
    main = at.groupBy("shingle").agg(F.max(F.struct("size", "component")).alias("main"), F.count("*").alias("components")).where("components > 1")
    open_ = written(placed.join(main.select("shingle", F.col("main.component").alias("main")), "shingle"), "open-prefixes")
    apart = (F.col("x.component") != F.col("y.component")) & ((F.col("y.component") == F.col("y.main")) | (F.col("x.item") < F.col("y.item")))
    rest = _candidates(open_.where("component <> main"), open_, apart, every_match=True)
    links = near_hubs.union(_linked(rest, texts))
    found = components(links).alias("f")

    known = members.join(found, members["item"] == F.col("f.item"), "left").select("doc_id", F.coalesce("component", members["item"]).alias("component_id"))
    return sized.join(known.distinct(), "doc_id", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their group; rows with a null id stay."""
    classes = similarity_classes(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("copy_id")).distinct()
    return docs.join(classes, docs["doc_id"] == classes["copy_id"], "left_anti")
