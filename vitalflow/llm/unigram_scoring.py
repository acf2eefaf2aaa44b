"""Add-one unigram scores over an unbounded vocabulary.

The most frequent words are scored where the text is, from a broadcast table of fixed size.
The others are rare, so that no key is hot, and meet their counts in a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from vitalflow.llm.shared_tables import written

#: Words in the broadcast table, 16 bytes each.
COMMON_WORDS = 1 << 16


def _hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word; two of n words share one with a chance of n / 2**64."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)


def _words(text: pa.Scalar) -> list[bytes]:
    """Runs of anything but ASCII white space, with A to Z in lower case."""
    return (text.as_py() or "").encode().lower().split()


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each word, by its hash, occurs in all whole texts: word, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for t in batch.column(0):
                found.update(_words(t))
            yield pa.RecordBatch.from_arrays([pa.array(_hashes(list(found))), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    return docs.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def unigram_scores(docs: DataFrame, training: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with the add-one score of every whole text under ``training``.

    A text's tokens are its words and one end. Adds n_tokens, n_known (seen in training),
    train_tokens (all of training) and base_score, the sum of log10((c + 1) / (N + V + 1))
    for N tokens of V kinds. Null texts count as empty ones; repeated rows score one by one.
    """
    counts = written(word_counts(training, text), "word-counts")
    ends = training.count()
    words, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, kinds = words + ends, kinds + (ends > 0)
    top = counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).orderBy("word").toArrow()
    common = docs.sparkSession.sparkContext.broadcast((top.column("word").to_numpy(), np.log10(top.column("n").to_numpy() + 1.0)))

    @F.arrow_udf("struct<n: long, known: long, logs: double, rare: array<long>>")
    def scan(texts: pa.Array) -> pa.Array:
        names, logs = common.value
        n, known, total, rare = [], [], [], []
        for t in texts:
            hashes = _hashes(_words(t))
            at = np.minimum(np.searchsorted(names, hashes), max(len(names) - 1, 0))
            found = names[at] == hashes if len(names) else np.zeros(len(hashes), bool)
            n.append(len(hashes))
            known.append(int(found.sum()))
            total.append(float(logs[at[found]].sum()))
            rare.append(hashes[~found])
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.int64()))
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip((n, known, total, rare), kinds)], ["n", "known", "logs", "rare"])

    kept = [c for c in docs.columns if c != text]
    scanned = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*kept).alias("kept"), scan(F.col(text)).alias("s"))
    scanned = written(scanned.select("row", "kept", "s.*"), "scanned-texts")
    rare = (
        scanned.select("row", F.explode("rare").alias("word"))
        .join(counts, "word")
        .groupBy("row")
        .agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("rare_logs"))
    )
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) + float(np.log10(ends + 1.0))
    n_tokens = F.col("n") + 1
    return scanned.drop("rare").join(rare, "row", "left").select(
        "kept.*",
        n_tokens.alias("n_tokens"),
        (F.col("known") + F.coalesce("rare_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (logs - n_tokens * float(np.log10(tokens + kinds + 1.0))).alias("base_score"),
    )
