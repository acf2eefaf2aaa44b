"""Digests that tell which parts of two versions of a table differ, without comparing rows.

A part's digest is the sum of its rows' hashes, so neither the order of rows nor their files matter,
and tasks sum up what they have before anything is shuffled. Different parts have equal digests
with a chance of one in 2**64.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def row_hash(rows: DataFrame, columns: Sequence[str]) -> Column:
    """A hash of the named columns. Spark's own skips NULLs, so which values are NULL goes in too."""
    def cell(name: str) -> Column:
        nested = isinstance(rows.schema[name].dataType, (T.StructType, T.ArrayType))
        return F.to_json(F.struct(name), {"ignoreNullFields": "false"}) if nested else F.col(name)

    return F.xxhash64(*[c for name in columns for c in (cell(name), F.col(name).isNull())])


def part_digests(rows: DataFrame, part: Column, columns: Sequence[str], weight: Column | None = None) -> DataFrame:
    """``part``, ``rows`` and ``digest``. Rows of ``weight`` -1 are taken off instead of added."""
    weight = F.lit(1) if weight is None else weight
    hashed = rows.select(part.alias("part"), weight.cast("long").alias("weight"),
                         row_hash(rows, columns).cast("decimal(20,0)").alias("hash"))
    signed = F.when(F.col("weight") < 0, -F.col("hash")).otherwise(F.col("hash"))
    return hashed.groupBy("part").agg(F.sum("weight").alias("rows"), F.sum(signed).alias("digest"))


def differing_parts(old: DataFrame, new: DataFrame) -> DataFrame:
    """The parts whose digests in ``old`` and ``new`` differ, or that only one of them has."""
    return old.union(new).groupBy("part", "rows", "digest").count().where("count = 1").select("part").distinct()
