"""Labelled rows, and bounded samples of them, on which classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a row: crc32 of its id as text, modulo ``folds``. A null id counts as ''."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """One row (doc_id, label) for each id with a label of 0 or 1."""
    return labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most_rows: int) -> DataFrame:
    """Up to ``most_rows`` rows of ``docs`` that have a label of 0 or 1, as (text, label).

    The rows are those whose id hashes lowest, so reruns take the same ones. The sample of
    ids is bounded, 16 bytes each, and so may be broadcast to the scan of the texts.
    """
    picked = known_labels(labels, label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")
