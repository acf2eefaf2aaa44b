"""Removes passages that an earlier document has, by seed and extend.

Seeds are winnowed anchors: of the 5-word runs in each 13-word window the one with the
lowest hash, so that equal windows have equal anchors. Documents are joined on anchors alone
first; most anchors belong to one document and end there. Around shared ones the match is extended
both ways, window by window, and windows that match an earlier document join to maximal repeats.

Texts go through the shuffles compressed, some megabytes in a row. Of what such a block holds
more than once only the first is compared with others, so a passage in very many texts stays cheap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.llm.shared_tables import written
from vitalflow.llm.word_hashes import hash_runs, hash_words, slices

#: Words of the shortest repeat, and of an anchor.
REPEAT, ANCHOR = 13, 5

#: Bytes of text in one block.
BLOCK_BYTES = 6 << 20

#: Groups of anchors, and of windows, for each shuffle partition.
GROUPS_PER_PARTITION = 8


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


class Windows:
    """All windows of the texts of a block: their places among its words, their hashes and
    the keys of their anchors. ``owner`` is the id of each window's document."""

    def __init__(self, ids: pa.Array, texts: pa.Array) -> None:
        found = [_words(t.as_py()) if i.is_valid else [] for i, t in zip(ids, texts)]
        words = hash_words([w for f in found for w in f])
        text = np.repeat(np.arange(len(found)), [len(f) for f in found])
        n = max(len(words) - REPEAT + 1, 0)
        self.places = np.flatnonzero(text[:n] == text[REPEAT - 1 :][:n])
        runs = hash_runs(words, ANCHOR)
        keys = runs[:n].copy()
        for k in range(1, REPEAT - ANCHOR + 1):
            np.minimum(keys, runs[k : k + n], out=keys)
        self.keys, self.hashes = keys[self.places], hash_runs(words, REPEAT)[self.places]
        self.owner = pc.fill_null(ids, 0).to_numpy()[text[self.places]]

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """The anchors' distinct keys, and which of them several documents have."""
        order = np.lexsort((self.owner, self.keys))
        keys, owner = self.keys[order], self.owner[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        last = np.append(first[1:], len(keys))[: len(first)] - 1
        return keys[first], owner[first] != owner[last]

    def extend(self, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Around ``shared`` anchors: the windows that a smaller id of this block has, which are
        repeats, and those still to be compared with other blocks. Both are indexes."""
        near = np.flatnonzero(np.isin(_short(self.keys), shared))
        order = near[np.lexsort((self.owner[near], self.keys[near], self.hashes[near]))]
        first = _first_owner(self.owner[order], self.hashes[order], self.keys[order])
        late = self.owner[order] > first
        return np.sort(order[late]), np.sort(order[~late])


def _short(keys: np.ndarray) -> np.ndarray:
    return keys.astype(np.uint32)


def _first_owner(owner: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """The first owner in each run of equal keys, for all of the run; rows are sorted by both."""
    new = np.append(True, np.any([k[1:] != k[:-1] for k in keys], axis=0))[: len(owner)]
    return owner[np.flatnonzero(new)[np.cumsum(new) - 1]]


def _spans(places: np.ndarray) -> bytes:
    """Sorted places as runs: pairs of the first place and the number of places."""
    first = np.flatnonzero(np.append(True, np.diff(places) != 1)[: len(places)])
    return np.stack([places[first], np.diff(np.append(first, len(places)))], axis=1).astype(np.int32).tobytes()


def _dealt(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(bucket, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else ():
        yield int(bucket[part[0]]), part


def _read(batch: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(batch).read_next_batch()


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [()] * len(schema), schema)], schema=schema)


def _blocks(docs: DataFrame) -> DataFrame:
    """``docs`` in compressed blocks, numbered: ``block`` and ``rows``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in slices(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(), BLOCK_BYTES):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=9))) as out:
                    out.write_batch(batch.slice(part.start, part.stop - part.start))
                yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int64()), "rows": pa.array([sink.getvalue().to_pybytes()], pa.binary())})
                block += 1

    return written(docs.mapInArrow(pack, "block long, rows binary"), "text-blocks")


def _shared_anchors(blocks: DataFrame, buckets: int) -> DataFrame:
    """For each block the keys of its anchors that several documents have: ``block``, ``shared``.

    Half of a key's bits go along. A chance match only has some windows compared in vain.
    """
    kind = pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("several", pa.binary())])

    def seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows in zip(batch.column("block").to_pylist(), batch.column("rows")):
                found = _read(rows.as_py())
                keys, several = Windows(found.column("doc_id"), found.column("text")).anchors()
                yield _rows([(b, block, _short(keys[part]).tobytes(), several[part].tobytes()) for b, part in _dealt(((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64))], kind)

    def join(group: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, np.uint32) for k in group["keys"].to_pylist()]
        several = np.frombuffer(b"".join(group["several"].to_pylist()), bool)
        _, key, blocks_with = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
        shared = (blocks_with > 1) | (np.bincount(key, several) > 0)
        kept = np.split(shared[key], np.cumsum([len(k) for k in keys])[:-1])
        return pa.table({"block": group["block"], "keys": pa.array([k[s].tobytes() for k, s in zip(keys, kept)], pa.binary())})

    found = blocks.mapInArrow(seed, "bucket int, block long, keys binary, several binary").groupBy("bucket").applyInArrow(join, "block long, keys binary")
    return found.where(F.octet_length("keys") > 0).groupBy("block").agg(F.collect_list("keys").alias("shared"))


def _repeated_windows(blocks: DataFrame, shared: DataFrame, buckets: int) -> DataFrame:
    """For each block the windows that a document with a smaller id has: ``block``, ``spans``."""
    kind = pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("places", pa.binary()), ("hashes", pa.binary()), ("checks", pa.binary()), ("owners", pa.binary())])

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows, keys in zip(batch.column("block").to_pylist(), batch.column("rows"), batch.column("shared").to_pylist()):
                found = _read(rows.as_py())
                w = Windows(found.column("doc_id"), found.column("text"))
                late, other = w.extend(np.frombuffer(b"".join(keys), np.uint32))
                out = [(-1, block, _spans(w.places[late]), b"", b"", b"")] if len(late) else []
                for b, part in _dealt(((w.hashes[other] >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64)):
                    own = other[part]
                    # Ids as differences compress well; a part of the anchor's key makes chance matches of hashes rarer still.
                    out.append((b, block, w.places[own].astype(np.int32).tobytes(), w.hashes[own].tobytes(), w.keys[own].astype(np.uint16).tobytes(), np.diff(w.owner[own], prepend=np.int64(0)).tobytes()))
                yield _rows(out, kind)

    def compare(group: pa.Table) -> pa.Table:
        if group["bucket"][0].as_py() < 0:
            return group.select(["block", "places"]).rename_columns(["block", "spans"])
        read = lambda name, kind: np.frombuffer(b"".join(group[name].to_pylist()), kind)
        owners = np.concatenate([np.cumsum(np.frombuffer(o, np.int64)) for o in group["owners"].to_pylist()])
        hashes, checks, places = read("hashes", np.uint64), read("checks", np.uint16), read("places", np.int32)
        order = np.lexsort((owners, checks, hashes))
        late = np.zeros(len(order), bool)
        late[order] = owners[order] > _first_owner(owners[order], hashes[order], checks[order])
        cuts = np.cumsum(pc.binary_length(group["places"]).to_numpy() // 4)[:-1]
        spans = [_spans(p[found]) for p, found in zip(np.split(places, cuts), np.split(late, cuts))]
        return pa.table({"block": group["block"], "spans": pa.array(spans, pa.binary())})

    sent = blocks.join(shared, "block").mapInArrow(extend, "bucket int, block long, places binary, hashes binary, checks binary, owners binary")
    # What is already decided needs no meeting place: its rows are dealt out at random.
    spread = F.when(F.col("bucket") < 0, F.pmod(F.xxhash64("block"), F.lit(buckets))).otherwise(F.lit(0)).alias("deal")
    met = sent.groupBy("bucket", spread).applyInArrow(compare, "block long, spans binary")
    return met.where(F.octet_length("spans") > 0).groupBy("block").agg(F.collect_list("spans").alias("spans"))


def _maximal_repeats(rows: pa.RecordBatch, spans: list[bytes]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """For each text its words, and its repeats as pairs of their first word and the word after."""
    words = [_words(t.as_py()) for t in rows.column("text")]
    counted = [len(w) if i.is_valid else 0 for w, i in zip(words, rows.column("doc_id"))]
    first, n = np.frombuffer(b"".join(spans), np.int32).reshape(-1, 2).T.astype(np.int64)
    edges = np.bincount(first, minlength=sum(counted) + 1) - np.bincount(first + n + REPEAT - 1, minlength=sum(counted) + 1)
    gone = np.cumsum(edges) > 0
    start = 0
    for text, size in zip(words, counted):
        turns = np.flatnonzero(np.diff(gone[start : start + size].astype(np.int8), prepend=0, append=0))
        yield text, turns.reshape(-1, 2)
        start += size


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with kept_text, n_words, n_removed and repeats: every text without what earlier ones have.

    ``repeats`` lists the maximal repeats, of 13 words or more: ``start`` is the number of the first word,
    from 0, ``stop`` that of the word behind the last. A word goes if a window of 13 words around it also
    starts in a document with a smaller doc_id; windows are judged on the texts as given. Kept words
    are joined by one space. Rows with equal ids are one document's, and repeat nothing from each
    other. Rows with a null id have no place in the order and keep their words. Null texts count as
    empty ones. Input columns with the names of the new ones give way.
    """
    new = "kept_text string, n_words long, n_removed long, repeats array<struct<start: int, stop: int>>"
    names = [c.split()[0] for c in new.split(", ", 3)]
    docs = docs.select(*(docs[c].cast("long").alias(c) if c == "doc_id" else docs[c] for c in docs.columns if c.lower() not in names))
    buckets = GROUPS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = _blocks(docs)
    repeated = _repeated_windows(blocks, _shared_anchors(blocks, buckets), buckets)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        for batch in batches:
            for packed, spans in zip(batch.column("rows"), batch.column("spans").to_pylist()):
                rows, out = _read(packed.as_py()), []
                for words, repeats in _maximal_repeats(rows, spans or []):
                    kept = np.ones(len(words), bool)
                    for start, stop in repeats:
                        kept[start:stop] = False
                    out.append((b" ".join(w for w, k in zip(words, kept) if k).decode(), len(words), int((~kept).sum()), [{"start": a, "stop": b} for a, b in repeats.tolist()]))
                columns = [pa.array(c, k) for c, k in zip(zip(*out), (pa.string(), pa.int64(), pa.int64(), span))]
                yield pa.RecordBatch.from_arrays([*rows.columns, *columns], [*rows.schema.names, *names])

    schema = docs.sparkSession.createDataFrame([], new).schema
    return blocks.join(repeated, "block", "left").mapInArrow(remove, type(schema)([*docs.schema, *schema]))
