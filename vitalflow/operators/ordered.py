"""Rows in a global order, with what the row before them says.

A window function sorts each key's rows in one task, which fails when one key holds a large share
of them. Here all rows are sorted by key and order together and dealt out in even shares, so a
frequent key is spread over several tasks. What a share needs from the one before it is a
single row; those rows, one for each share, go through Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow.streaming.runs import shared_root


def in_even_shares(rows: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """``rows`` sorted over all partitions, and kept so in the shared checkpoint folder.

    Partition limits are drawn from a sample, so they'd differ if Spark computed them again.
    """
    context = rows.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_root(rows.sparkSession))
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()


def carried(shares: DataFrame, summarise: Callable[[Iterator[pa.RecordBatch]], dict[str, Any] | None], schema: str,
            carry: Callable[[Any, dict[str, Any]], Any]) -> dict[int, Any]:
    """What each share gets from those before it, by partition number.

    ``summarise`` makes one row of ``schema`` from a share, in its task; ``carry`` turns what came
    into a share, and its row, into what leaves it. Empty shares pass on what they get.
    """
    def last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = summarise(b for b in batches if b.num_rows)
        if found is not None:
            yield pa.RecordBatch.from_pylist([{"share": TaskContext.get().partitionId()} | found], kind)

    from pyspark.sql.pandas.types import to_arrow_schema
    ddl = f"share int, {schema}"
    kind = to_arrow_schema(shares.sparkSession.createDataFrame([], ddl).schema)
    entering, state = {}, None
    for row in sorted(shares.mapInArrow(last, ddl).collect()):
        entering[row["share"]] = state
        state = carry(state, row.asDict())
    return entering


def with_preceding(rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column], value: str, name: str) -> DataFrame:
    """``rows`` with ``name``: the text ``value`` of the row before, among those with equal ``keys``.

    The first row of each key gets NULL. With a falling ``order`` it's the row after. NULL keys
    are equal.
    """
    keyed = rows.withColumn("__key", F.to_json(F.struct(*keys)))
    shares = in_even_shares(keyed, [*keys, *order])

    def last_row(batches: Iterator[pa.RecordBatch]) -> dict[str, Any] | None:
        last = None
        for last in batches:
            pass
        return last and {c: last.column(f)[-1].as_py() for c, f in (("key", "__key"), ("value", value))}

    entering = carried(shares, last_row, "key string, value string", lambda _, row: (row["key"], row["value"]))
    kept = [c for c in rows.columns]

    def attach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = entering.get(TaskContext.get().partitionId()) or (None, None)
        for batch in batches:
            if batch.num_rows:
                key, own = batch.column("__key"), batch.column(value)
                shifted = lambda first, column: pa.concat_arrays([pa.array([first], column.type), column.slice(0, len(column) - 1)])
                found = pc.if_else(pc.fill_null(pc.equal(key, shifted(before[0], key)), False), shifted(before[1], own), pa.scalar(None, own.type))
                before = key[-1].as_py(), own[-1].as_py()
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), found], [*kept, name])

    schema = rows.withColumn(name, F.lit(None).cast("string")).schema
    return shares.mapInArrow(attach, schema)
