"""Language-model scores by prediction by partial matching.

A trie of byte contexts, counted over the whole training text, predicts each byte from the
longest context it knows. A byte that this context hasn't seen escapes to the next shorter
one, where the bytes already ruled out are excluded. The score of a text is the log10
probability of its UTF-8 bytes and its end.

Every context counts, however many the corpus has. The most frequent ones are in a trie of
fixed size, which scores texts where they are. Bytes after other contexts meet the counts of
these in a shuffle. No such context is frequent, so no meeting place is crowded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.llm.shared_tables import written
from vitalflow.llm.word_hashes import slices

#: Longest context in bytes, and contexts in the trie.
ORDER, STATES = 5, 1 << 16

#: Stands for the end of a text, and for what precedes its start; UTF-8 never has it.
END = 0xFF

#: Bytes counted at once, and bytes of a text scored in a row.
COUNTED_BYTES, STRETCH = 1 << 22, 1 << 11

#: Contexts outside the trie lie in so many groups at least, and a group has about so many counts.
GROUPS, COUNTS_IN_GROUP = 64, 1 << 22

#: Texts that meet one copy of a group, and bytes of them that are looked up at once.
TEXTS_IN_DEAL, LOOKED_UP_BYTES = 1 << 20, 1 << 24

_DEALT = "bucket int, of_text boolean, keys binary, figures binary"


def _joined(texts: pa.Array | list[str | None], order: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one buffer, each after ``order`` end marks and before one; where each starts."""
    raw = [(str(t) if t is not None else "").encode() for t in (texts.to_pylist() if isinstance(texts, pa.Array) else texts)]
    buffer = b"".join(bytes([END]) * order + r + bytes([END]) for r in raw)
    sizes = np.array([len(r) + order + 1 for r in raw], dtype=np.int64)
    return np.frombuffer(buffer, np.uint8), np.cumsum(sizes) - sizes + order


def count_grams(texts: pa.Array | list[str | None], order: int = ORDER) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each byte with the ``order`` before it, packed into one integer, and how often it occurs."""
    buffer, starts = _joined(texts, order)
    counted = np.ones(len(buffer), bool)
    for k in range(order):
        counted[starts - 1 - k] = False
    places = np.flatnonzero(counted)
    for i in range(0, len(places), COUNTED_BYTES):
        yield np.unique(_grams(buffer, places[i : i + COUNTED_BYTES], order), return_counts=True)


def _grams(buffer: np.ndarray, at: np.ndarray, order: int) -> np.ndarray:
    """The bytes at some places, each with the ``order`` before it, packed into integers."""
    grams = np.zeros(len(at), np.int64)
    for k in range(order, -1, -1):
        grams = (grams << 8) | buffer[at - k]
    return grams


@dataclass(frozen=True, eq=False)
class ContextTrie:
    """An automaton over bytes: by state and byte, the log10 probability and the next state.

    ``seen`` tells which bytes were counted after a state's context, ``lengths`` how long that
    is. ``counts`` are what the trie was built from; only they are pickled, being a tenth of its
    size. ``table`` has the counts of all contexts, those outside the trie included, and
    ``frequent`` lists the ones in the trie.
    """

    order: int
    costs: np.ndarray
    following: np.ndarray
    seen: np.ndarray
    lengths: np.ndarray
    counts: tuple[np.ndarray, ...]
    table: DataFrame | None = None
    frequent: DataFrame | None = None

    def __reduce__(self) -> tuple:
        return build_trie, (*self.counts, self.order)

    @cached_property
    def shipped(self) -> Broadcast[ContextTrie]:
        return self.table.sparkSession.sparkContext.broadcast(self)

    def score(self, texts: pa.Array | list[str | None]) -> np.ndarray:
        """log10 probability of every whole text by the contexts of the trie alone."""
        return self.scan(texts)[0]

    def scan(self, texts: pa.Array | list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``score``, and the bytes that a context outside the trie may predict better.

        These come with the ``order`` bytes before them, text by text, and with the places where
        each text's begin and the last one's end. Stretches of all texts advance side by side.
        """
        buffer, starts = _joined(texts, self.order)
        if not len(starts):
            return np.zeros(0), np.zeros(0, np.int64), np.zeros(1, np.int64)
        sizes = np.diff(np.append(starts, len(buffer) + self.order)) - self.order
        stretches = -(-sizes // STRETCH)
        text = np.repeat(np.arange(len(starts)), stretches)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        first = starts[text] + nth * STRETCH
        length = np.minimum(sizes[text] - nth * STRETCH, STRETCH)
        longest_first = np.argsort(-length, kind="stable")
        text, first, length = text[longest_first], first[longest_first], length[longest_first]
        # The bytes before a stretch bring the automaton to the right state.
        state = np.zeros(len(text), np.int64)
        for k in range(self.order, 0, -1):
            state = self.following[state, buffer[first - k]].astype(np.int64)
        total = np.zeros(len(text))
        active = np.searchsorted(-length, -np.arange(int(length[0])), side="left")
        costs, following, short = self.costs.ravel(), self.following.ravel(), self.lengths < self.order
        unsettled = []
        for k, n in enumerate(active):
            at = first[:n] + k
            cell = (state[:n] << 8) | buffer[at]
            total[:n] += costs[cell]
            unsettled.append(at[short[state[:n]]])
            state[:n] = following[cell]
        places = np.sort(np.concatenate(unsettled))
        begins = np.append(np.searchsorted(places, starts), len(places))
        return np.bincount(text, total, minlength=len(starts)), _grams(buffer, places, self.order), begins

    def longest(self, size: np.ndarray | int, context: np.ndarray) -> np.ndarray:
        """The state of the longest ending of each packed context that the trie has."""
        state = np.zeros(len(context), np.int64)
        for k in range(self.order - 1, -1, -1):
            state = np.where(k < size, self.following[state, (context >> 8 * k) & 255], state)
        return state

    def buckets(self, state: np.ndarray, context: np.ndarray, n: int) -> np.ndarray:
        """Where contexts outside the trie meet: one of ``n`` buckets by their shortest ending outside it."""
        size = self.lengths[state].astype(np.int64) + 1
        ending = (context & ((1 << 8 * size) - 1)) | (size << 40)
        return ((ending.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.int64) % n

    def gains(self, keys: np.ndarray, figures: np.ndarray, grams: np.ndarray) -> np.ndarray:
        """What contexts outside the trie add to the log10 probability of each gram's last byte.

        ``keys`` are sorted, and ``figures`` has the rows of ``other_contexts`` for them.
        """
        context, symbol = grams >> 8, grams & 255
        state = self.longest(self.order, context)
        base, seen, length = self.costs[state, symbol].astype(float), self.seen[state, symbol], self.lengths[state]
        cost = base.copy()
        for size in range(1, self.order + 1) if len(keys) else ():
            at = np.flatnonzero(length < size)
            key = _key(size, context[at] & ((1 << 8 * size) - 1), symbol[at])
            row = np.searchsorted(keys, key)
            row = np.minimum(row, len(keys) - 1)
            row -= (keys[row] >> 8 != key >> 8) & (row > 0)  # any byte of the context will do
            known = keys[row] >> 8 == key >> 8
            at, row, key = at[known], row[known], key[known]
            hit = keys[row] == key
            cost[at] = np.where(hit, figures[0, row], cost[at] + np.where(seen[at], figures[1, row], figures[2, row]))
            seen[at] = hit
        return cost - base


def _key(size: np.ndarray | int, context: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    return (size << 48) | (context << 8) | symbol


def build_trie(size: np.ndarray, context: np.ndarray, symbol: np.ndarray, n: np.ndarray, order: int = ORDER) -> ContextTrie:
    """The automaton for counts of ``symbol`` after each packed ``context`` of ``size`` bytes.

    The contexts must hold every beginning and ending of each of them.
    """
    keys = context.astype(np.int64) | (size.astype(np.int64) << 56)
    states = np.unique(np.append(keys, 0))  # sorted by size, so that shorter ones come first
    lengths, contexts = states >> 56, states & ((1 << 56) - 1)
    at = lambda size, context: np.searchsorted(states, context | (size << 56))
    counts = np.zeros((len(states), 256), np.float32)
    np.add.at(counts, (at(size.astype(np.int64), context.astype(np.int64)), symbol), n)
    shorter = at(np.maximum(lengths - 1, 0), contexts & ((1 << (8 * np.maximum(lengths - 1, 0))) - 1))
    following = np.zeros(counts.shape, np.uint16 if len(states) <= 1 << 16 else np.int32)
    for k in range(order + 1):
        level = np.flatnonzero(lengths == k)
        if k:
            following[level] = following[shorter[level]]
        longer = np.flatnonzero(lengths == k + 1)
        following[at(lengths[longer] - 1, contexts[longer] >> 8), contexts[longer] & 255] = longer
    costs = np.empty(counts.shape, np.float32)
    for k in range(order + 1):
        level = np.flatnonzero(lengths == k)
        for i in range(0, len(level), 2048):
            part = level[i : i + 2048]
            costs[part] = _costs(counts[part], counts[shorter[part]] if k else None, costs[shorter[part]])
    rows = size.astype(np.uint8), context, symbol.astype(np.uint8), n
    return ContextTrie(order, costs, following, counts > 0, lengths.astype(np.uint8), rows)


def _costs(counts: np.ndarray, above: np.ndarray | None, costs_above: np.ndarray) -> np.ndarray:
    """log10 probabilities of all bytes after some contexts, from the counts and probabilities
    ``above``, after the next shorter ones. The empty context has none above it."""
    seen = counts > 0
    kinds = seen.sum(1, keepdims=True)
    # As many escapes are expected as there were new bytes so far.
    total = np.maximum(counts.sum(1, keepdims=True, dtype=float) + kinds, 1)
    escape = np.log10(np.where(kinds > 0, kinds / total, 1))
    if above is None:
        unseen = escape - np.log10(np.maximum(256 - kinds, 1))
    else:
        kinds_above = (above > 0).sum(1, keepdims=True)
        total_above = above.sum(1, keepdims=True, dtype=float) + kinds_above
        kinds_left = kinds_above - kinds
        left = np.maximum(total_above - (above * seen).sum(1, keepdims=True, dtype=float) - kinds, 1)
        step_seen = escape + np.log10(total_above / left)
        step_new = escape + np.log10(np.where(kinds_left > 0, kinds_left / left, 1)) - np.log10(kinds_above / total_above)
        unseen = costs_above + np.where(above > 0, step_seen, step_new).astype(np.float32)
    return np.where(seen, np.log10(np.maximum(counts, 1) / total.astype(np.float32)), unseen)


def learn(texts: DataFrame, text: str = "text", order: int = ORDER, states: int = STATES) -> ContextTrie:
    """The trie for all rows of ``texts``; a null text counts as an empty one.

    Counts are added up by Spark. The driver gets the counts of the ``states`` most frequent
    contexts only, of at most 256 bytes each; the others stay in the trie's ``table``.
    """

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for gram, n in count_grams(batch.column(0), order):
                yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(n.astype(np.int64))], ["gram", "n"])

    counted = texts.select(text).mapInArrow(grams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    sizes = F.array(*(F.struct(F.lit(k).alias("size"), F.shiftright("gram", 8).bitwiseAND(F.lit((1 << 8 * k) - 1)).alias("context")) for k in range(order + 1)))
    symbol = F.col("gram").bitwiseAND(F.lit(255)).alias("symbol")
    counted = counted.select(F.inline(sizes), symbol, "n").groupBy("size", "context", "symbol").agg(F.sum("n").alias("n"))
    counted = written(counted, "byte-contexts")
    # A context is never more frequent than its parts, which are shorter: they come first.
    kept = counted.groupBy("size", "context").agg(F.sum("n").alias("all")).orderBy(F.desc("all"), "size", "context").limit(states).drop("all")
    kept = written(kept, "frequent-contexts")
    rows = counted.join(F.broadcast(kept), ["size", "context"]).select("size", "context", "symbol", "n").toArrow()
    return replace(build_trie(*(rows.column(c).to_numpy() for c in ("size", "context", "symbol", "n")), order), table=counted, frequent=kept)


def other_contexts(counted: DataFrame, frequent: DataFrame) -> DataFrame:
    """For each byte seen after a context that isn't ``frequent``: size, context, symbol, its log10 probability ``cost``, and two steps.

    A byte not seen after the context has the probability that the next shorter context gives it,
    changed by ``step_seen`` if it was seen after that one and by ``step_new`` if not.
    """
    shorter = F.expr("context & (shiftleft(1L, 8 * (size - 1)) - 1)").alias("shorter")
    longer_size = (F.col("size") + 1).alias("size")
    above = counted.select(longer_size, F.col("context").alias("shorter"), "symbol", F.col("n").alias("n_above"))
    totals = counted.groupBy("size", "context").agg(F.sum("n").alias("all_above"), F.count("*").alias("kinds_above"))
    contexts = (
        counted.where("size > 0")
        .join(F.broadcast(frequent), ["size", "context"], "left_anti")
        .select("size", "context", shorter, "symbol", "n")
        .join(above, ["size", "shorter", "symbol"])
        .groupBy("size", "context", "shorter")
        .agg(F.sum("n").alias("all"), F.count("*").alias("kinds"), F.sum("n_above").alias("ruled_out"), F.collect_list(F.struct("symbol", "n")).alias("symbols"))
        .join(totals.select(longer_size, F.col("context").alias("shorter"), "all_above", "kinds_above"), ["size", "shorter"])
    )
    total, total_above = F.col("all") + F.col("kinds"), F.col("all_above") + F.col("kinds_above")
    kinds_left = F.col("kinds_above") - F.col("kinds")
    left = F.col("all_above") - F.col("ruled_out") + kinds_left
    escape = F.log10(F.col("kinds") / total)
    step_seen = F.when(kinds_left > 0, escape + F.log10(total_above / left)).otherwise(0.0)
    step_new = escape + F.when(kinds_left > 0, F.log10(kinds_left / left)).otherwise(0.0) - F.log10(F.col("kinds_above") / total_above)
    rows = contexts.select("size", "context", total.alias("total"), step_seen.alias("step_seen"), step_new.alias("step_new"), F.inline("symbols"))
    return rows.select("size", "context", "symbol", F.log10(F.col("n") / F.col("total")).alias("cost"), "step_seen", "step_new")


def scan_texts(docs: DataFrame, trie: ContextTrie, text: str = "text", output: str = "score") -> DataFrame:
    """``docs`` with what the trie finds in every whole text, for ``complete_scores``; null texts count as empty."""
    shipped = trie.shipped

    @F.arrow_udf("struct<known: double, unsettled: array<long>>")
    def scan(texts: pa.Array) -> pa.Array:
        known, grams, begins = shipped.value.scan(texts)
        return pa.StructArray.from_arrays([pa.array(known, pa.float64()), pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(grams))], ["known", "unsettled"])

    return docs.withColumn("text_number", F.monotonically_increasing_id()).withColumn(output, scan(F.col(text)))


def _dealt(bucket: np.ndarray, of_text: bool, keys: np.ndarray, figures: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket, with its keys and figures; row numbers are held as differences, which compress well."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    parts = np.split(order, cuts) if len(order) else []
    packed = lambda part: np.diff(figures[part], prepend=np.int64(0)) if of_text else figures[:, part].astype(np.float32)
    columns = ([int(bucket[p[0]]) for p in parts], [of_text] * len(parts), [keys[p].tobytes() for p in parts], [packed(p).tobytes() for p in parts])
    kinds = (pa.int32(), pa.bool_(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["bucket", "of_text", "keys", "figures"])


def complete_scores(scanned: DataFrame, trie: ContextTrie, output: str = "score") -> DataFrame:
    """The log10 probability of every whole text, from all contexts counted.

    ``scanned`` comes from ``scan_texts`` and must have been written since, so that its text
    numbers stay. They are dropped here.
    """
    shipped = trie.shipped
    buckets = max(GROUPS, -(-trie.table.count() // COUNTS_IN_GROUP))
    # Many texts are dealt to several tasks by group, each with a copy of the group's contexts.
    deals = min(-(-scanned.count() // TEXTS_IN_DEAL), -(-int(scanned.sparkSession.conf.get("spark.sql.shuffle.partitions")) // buckets)) or 1

    def deal_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shipped.value
        for batch in batches:
            size, context, symbol, *figures = (c.to_numpy() for c in batch.columns)
            size = size.astype(np.int64)
            state = known.longest(size, context)
            out = known.lengths[state] < size
            bucket = known.buckets(state[out], context[out], buckets)
            yield _dealt(bucket, False, _key(size, context, symbol)[out], np.stack(figures)[:, out])

    def deal_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shipped.value
        for batch in batches:
            lists = batch.column(1)
            grams, number = lists.flatten().to_numpy(), np.repeat(batch.column(0).to_numpy(), np.diff(lists.offsets.to_numpy()))
            yield _dealt(known.buckets(known.longest(known.order, grams >> 8), grams >> 8, buckets), True, grams, number)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Contexts come before texts, which are many and pass by."""
        keys, figures = [np.zeros(0, np.int64)], [np.zeros((3, 0), np.float32)]
        table = None
        for batch in batches:
            of_text = batch.column(1).to_numpy(zero_copy_only=False)
            first = int(np.count_nonzero(~of_text))
            packed, values = batch.column(2), batch.column(3)
            for i in range(first):
                keys.append(np.frombuffer(packed[i].as_py(), np.int64))
                figures.append(np.frombuffer(values[i].as_py(), np.float32).reshape(3, -1))
            if first == len(of_text):
                continue
            if table is None:
                all_keys = np.concatenate(keys)
                order = np.argsort(all_keys)
                table = all_keys[order], np.concatenate(figures, axis=1)[:, order]
                keys, figures = [], []
            packed, values = packed[first:].to_pylist(), values[first:].to_pylist()
            for part in slices(np.array([len(p) for p in packed]), LOOKED_UP_BYTES):
                grams, where = np.unique(np.frombuffer(b"".join(packed[part]), np.int64), return_inverse=True)
                number = np.concatenate([np.cumsum(np.frombuffer(v, np.int64)) for v in values[part]])
                numbers, text = np.unique(number, return_inverse=True)
                gains = np.bincount(text, shipped.value.gains(*table, grams)[where])
                yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(gains)], ["text_number", "gain"])

    contexts = other_contexts(trie.table, trie.frequent).mapInArrow(deal_contexts, _DEALT)
    texts = scanned.select("text_number", F.col(output)["unsettled"].alias("grams")).mapInArrow(deal_texts, _DEALT)
    copies = contexts.withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(deals - 1))))
    one_deal = texts.withColumn("deal", F.pmod(F.xxhash64("figures"), F.lit(deals)).cast("int"))
    met = copies.union(one_deal).repartition(buckets * deals, "bucket", "deal").drop("deal").sortWithinPartitions("of_text").mapInArrow(meet, "text_number long, gain double")
    gains = met.groupBy("text_number").agg(F.sum("gain").alias("gain"))
    score = (F.col(output)["known"] + F.coalesce("gain", F.lit(0.0))).alias(output)
    kept = [score if c == output else F.col(c) for c in scanned.columns if c != "text_number"]
    return scanned.join(gains, "text_number", "left").select(*kept)
