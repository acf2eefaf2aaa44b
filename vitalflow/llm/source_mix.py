"""Mixing sources to target weights by Pareto order sampling.

Each source has a target number of words. A document is first taken in as many whole
copies as the target holds its source. For the words still missing, documents are ranked
by random odds divided by their inclusion odds, and the lowest ranks are taken until the
missing size is reached. All of it is a function of a row's own values and a few numbers
of its source, so a hot source needs no task of its own and reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.llm.shared_tables import written
from vitalflow.llm.text_measures import count_words

#: Slices of the rank's range in which words are summed to find where a sample ends.
RANK_SLICES = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], most_copies: int) -> DataFrame:
    """One row per source of ``sizes`` (source, size): source_size and target.

    Sources take ``weights`` in turn, by code point, null last, and share the total of all
    sizes. A target stops at ``most_copies`` times its source's size; the excess goes to
    the others by weight. Only the sums, one row per source, are ordered in one task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    turns = F.array(*(F.lit(float(w)) for w in weights))
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(turns, (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("most", F.col("source_size") * float(most_copies))
    )
    # Sources reach their limit in the order of limit by weight. The level is what a unit
    # of weight gets once all that stand before the first unlimited source are full.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = sources.withColumn("level", level)
    full = F.col("most") <= F.col("level") * F.col("weight")
    shared = F.max(F.when(~full, F.col("level"))).over(everything)
    target = F.least(F.col("most"), F.coalesce(shared * F.col("weight"), F.col("most")))
    return levels.select("source", "source_size", target.alias("target"))


def document_ranks(docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` with ``size`` (words) and a random ``draw`` from 0 to 1.

    The draw depends on seed, id and text alone: rows equal in both are drawn together.
    """
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11)
    return docs.withColumns({"size": count_words(F.col("text")), "draw": (drawn + F.lit(0.5)) / F.lit(float(1 << 53))})


def _rank(draw: Column, size: Column, missing_share: Column, mean_size: Column) -> Column:
    """The Pareto rank, squeezed from odds into the range 0 to 1.

    Inclusion probability is the missing share of the source; a document longer than the
    mean gets proportionally less, so that no long text decides how near the sample comes.
    """
    wanted = missing_share * F.least(F.lit(1.0), mean_size / F.greatest(size, F.lit(1)))
    odds = (draw / (1 - draw)) / (wanted / (1 - wanted))
    return odds / (1 + odds)


def sampling_plan(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, what decides a row's copies: whole copies, last rank taken, a filler's rank.

    ``sizes`` has source, size and draw. The sample ends before the document that would
    pass the target; the filler is the one left out whose size comes nearest to the words
    then missing, if taking it brings the source nearer to its target.
    """
    counted = sizes.groupBy("source").agg(F.avg("size").alias("mean_size"))
    s, c = targets.alias("s"), counted.alias("c")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = (
        s.join(c, F.col("s.source").eqNullSafe(F.col("c.source")))
        .select("s.source", "source_size", "target", "mean_size", F.floor(rate + 1e-12).alias("whole"))
        .withColumn("missing", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
        .withColumn("missing_share", F.when(F.col("missing") > 0, F.col("missing") / F.col("source_size")))
    )
    plan = written(plan, "source-plan")
    ranked = (
        _with_plan(sizes, plan)
        .where((F.col("missing_share") > 0) & (F.col("size") > 0))
        .select("source", "size", "missing", _rank(F.col("draw"), F.col("size"), F.col("missing_share"), F.col("mean_size")).alias("rank"))
        .withColumn("slice", F.floor(F.col("rank") * RANK_SLICES))
    )
    up_to = Window.partitionBy("source").orderBy("slice")
    slices = ranked.groupBy("source", "slice", "missing").agg(F.sum("size").alias("words")).withColumn("sum", F.sum("words").over(up_to))
    ends = slices.where(F.col("sum") > F.col("missing")).groupBy("source").agg(F.min(F.struct("slice", (F.col("sum") - F.col("words")).alias("before"))).alias("end")).select("source", "end.*")
    ends = written(ends, "source-sample-ends").alias("e")
    in_last = ranked.alias("r").join(ends, F.col("r.source").eqNullSafe(F.col("e.source")) & (F.col("r.slice") == F.col("e.slice")))
    exact = in_last.groupBy("r.source", "rank", "missing", "before").agg(F.sum("size").alias("words"))
    sums = exact.withColumn("sum", F.col("before") + F.sum("words").over(Window.partitionBy("source").orderBy("rank")))
    taken = F.col("sum") <= F.col("missing")
    cuts = sums.groupBy("source", "missing", "before").agg(
        F.max(F.when(taken, F.col("rank"))).alias("in_slice"), F.max(F.when(taken, F.col("sum"))).alias("reached")
    )
    cuts = written(
        cuts.join(ends.select(F.col("source").alias("of"), "slice"), F.col("source").eqNullSafe(F.col("of"))).select(
            "source",
            F.coalesce("in_slice", F.col("slice") / F.lit(float(RANK_SLICES)) - 1e-15).alias("last_rank"),
            (F.col("missing") - F.coalesce("reached", "before")).alias("gap"),
        ),
        "source-cuts",
    ).alias("k")
    left_out = ranked.alias("r").join(cuts, F.col("r.source").eqNullSafe(F.col("k.source"))).where(F.col("rank") > F.col("last_rank"))
    fillers = (
        left_out.groupBy("r.source", "rank", "gap", "last_rank")
        .agg(F.sum("size").alias("words"))
        .groupBy("source", "gap", "last_rank")
        .agg(F.min(F.struct(F.abs(F.col("gap") - F.col("words")).alias("off"), "rank")).alias("f"))
        .select(F.col("source").alias("of"), "last_rank", F.when(F.col("f.off") < F.col("gap"), F.col("f.rank")).alias("filler"))
    )
    # A source whose sample has no end takes every document once more.
    joined = plan.join(fillers, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    return joined.withColumn("last_rank", F.when(F.col("missing_share") > 0, F.coalesce("last_rank", F.lit(1.0))).otherwise(-1.0))


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows with the columns of their source's plan."""
    named = plan.withColumnRenamed("source", "plan_source")
    return rows.join(named, rows["source"].eqNullSafe(named["plan_source"])).drop("plan_source")


def copies(size: Column) -> Column:
    """How often a row is taken, from its own columns and those of its source's plan."""
    rank = _rank(F.col("draw"), size, F.col("missing_share"), F.col("mean_size"))
    drawn = (F.col("missing_share") > 0) & ((rank <= F.col("last_rank")) | (rank == F.col("filler")))
    return (F.col("whole") + F.when(drawn, 1).otherwise(0)).cast("long")


def mix_plan(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_copies: int = 3, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Every row's id, source, size and draw, and the plan of every source."""
    sizes = written(document_ranks(docs, seed).select("doc_id", "source", "size", "draw"), "document-sizes")
    plan = sampling_plan(sizes, written(source_targets(sizes, weights, most_copies), "source-targets"))
    return sizes, written(plan, "sampling-plan")


def document_copies(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_copies: int = 3, seed: int = 7) -> DataFrame:
    """How much the mix takes of every document of ``docs`` (doc_id, source, text).

    Returns doc_id, size (words), source_size, target (of the source, in words), copies and
    taken (copies times size). Null sources form one source, the last. Texts without words
    are neither counted nor drawn, but share whole copies. An empty table gives no rows.
    """
    sizes, plan = mix_plan(docs, weights, most_copies, seed)
    taken = _with_plan(sizes, plan).withColumn("copies", copies(F.col("size")))
    return taken.select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_copies: int = 3, seed: int = 7) -> DataFrame:
    """The mixed documents: every row of ``docs`` as often as the mix takes it, columns unchanged."""
    columns = [F.col(f"row.`{c}`") for c in docs.columns]
    _, plan = mix_plan(docs, weights, most_copies, seed)
    rows = document_ranks(docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("row")), seed)
    taken = _with_plan(rows, plan).withColumn("copies", copies(F.col("size")).cast("int"))
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(*columns)
