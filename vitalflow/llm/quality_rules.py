"""Quality rules whose thresholds adapt to each language and source.

Fixed cutoffs reject whole languages and miss a source's own junk. Here every measure is
summarised per language and source in a quantile sketch: counts in logarithmic buckets,
which bound the relative error and merge by adding. A text is rejected where a measure
lies far above the upper quartile of its group.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.llm import text_measures as measure
from vitalflow.llm.shared_tables import written

#: Relative width of a sketch's buckets, and the value up to which all share bucket 0.
BUCKET_WIDTH, SMALLEST = 0.02, 1e-4

#: The measures that rules watch, each with the least spread taken for granted, so that a
#: group in which nearly all texts agree doesn't reject the slightest difference.
LEAST_SPREAD = {"symbol_ratio": 0.03, "mark_ratio": 0.3, "repeated_line_share": 0.15, "repeated_word_share": 0.1}

#: How many spreads above the upper quartile a text may lie.
REACH = 3.0

#: Texts that a group needs for thresholds of its own; smaller ones use their language's.
LEAST_TEXTS = 200

SYMBOLS = "#*$%&|<>"


def text_measures(text: Column) -> Column:
    """Counts of a whole text as one struct; those of a null text are those of an empty one.

    n_words; word_chars (code points in words); n_symbols (``#*$%&|<>``); n_marks (neither
    letter, digit nor space); n_lines (with a word); n_dup_lines (equal to an earlier
    one); n_repeat_words (in 5-word windows found twice or more).
    """

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            measure.count_matching(text, SYMBOLS).alias("n_symbols"),
            measure.count_matching(text, r"\p{P}\p{S}").alias("n_marks"),
            F.size(F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))).cast("long").alias("n_lines"),
            measure.repeated_lines(text).alias("n_dup_lines"),
            measure.repeated_window_words(words, 5).alias("n_repeat_words"),
        )

    return measure.bound(measure.words(text), counts)


def ratios() -> dict[str, Column]:
    """The watched measures, from the counts of ``text_measures``."""
    words = F.greatest("n_words", F.lit(1))
    return {
        "symbol_ratio": F.col("n_symbols") / words,
        "mark_ratio": F.col("n_marks") / words,
        "repeated_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeated_word_share": F.col("n_repeat_words") / words,
    }


def base_failed() -> Column:
    """Too short a text, or over a fifth of its words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def sketches(measured: DataFrame) -> DataFrame:
    """Quantile sketches: lang, source, measure, bucket, n.

    ``measured`` has lang, source and the watched measures. Partial counts are added up
    before the shuffle, so a hot group sends few rows from each task.
    """
    bucket = lambda x: F.when(x <= SMALLEST, 0).otherwise(F.ceil(F.log(x / SMALLEST) / math.log1p(BUCKET_WIDTH))).cast("int")
    each = F.array(*(F.struct(F.lit(name).alias("measure"), bucket(F.col(name)).alias("bucket")) for name in LEAST_SPREAD))
    return measured.select("lang", "source", F.inline(each)).groupBy("lang", "source", "measure", "bucket").agg(F.count("*").alias("n"))


def merged(*parts: DataFrame) -> DataFrame:
    """One set of sketches for the rows of several, such as those of earlier batches."""
    return reduce(DataFrame.unionByName, parts).groupBy("lang", "source", "measure", "bucket").agg(F.sum("n").alias("n"))


def thresholds(sketched: DataFrame) -> DataFrame:
    """Per lang and source, the highest value that each measure may have (``max_<measure>``).

    Groups of under ``LEAST_TEXTS`` texts use the merged sketch of their language, and
    languages of so few the merged sketch of all.
    """
    # Level 0 is the group's own sketch, 1 that of its language, 2 that of all texts.
    groups = sketched.select(
        "measure", "bucket", "n",
        F.inline(F.array(*(
            F.struct(F.lit(level).alias("level"), (F.col("lang") if level < 2 else F.lit(None).cast("string")).alias("lang"),
                     (F.col("source") if level < 1 else F.lit(None).cast("string")).alias("source"))
            for level in range(3)
        ))),
    )
    buckets = groups.groupBy("level", "lang", "source", "measure", "bucket").agg(F.sum("n").alias("n"))
    group = Window.partitionBy("level", "lang", "source", "measure")
    ranked = buckets.withColumns({"up_to": F.sum("n").over(group.orderBy("bucket")), "all": F.sum("n").over(group)})
    value = F.when(F.col("bucket") == 0, 0.0).otherwise(SMALLEST * F.pow(F.lit(1 + BUCKET_WIDTH), F.col("bucket") - 0.5))
    quartile = lambda q: F.min(F.when(F.col("up_to") >= q * F.col("all"), value))
    quartiles = ranked.groupBy("level", "lang", "source", "measure").agg(quartile(0.25).alias("low"), quartile(0.75).alias("high"), F.max("all").alias("texts"))
    limit = lambda name, least: F.max(F.when(F.col("measure") == name, F.col("high") + REACH * F.greatest(F.col("high") - F.col("low"), F.lit(least))))
    limits = written(
        quartiles.groupBy("level", "lang", "source").agg(F.max("texts").alias("texts"), *(limit(n, s).alias(f"max_{n}") for n, s in LEAST_SPREAD.items())),
        "quality-limits",
    )
    values = F.struct("texts", *(f"max_{n}" for n in LEAST_SPREAD))
    own, language = (limits.where(F.col("level") == k).select("lang", "source", values.alias(f"v{k}")) for k in range(2))
    o, g = own.alias("o"), language.alias("g")
    joined = o.join(g, F.col("o.lang").eqNullSafe(F.col("g.lang")))
    overall = limits.where(F.col("level") == 2).select(values).scalar()
    chosen = F.when(F.col("v0.texts") >= LEAST_TEXTS, F.col("v0")).when(F.col("v1.texts") >= LEAST_TEXTS, F.col("v1")).otherwise(overall)
    return joined.select("o.lang", "o.source", chosen.alias("v")).select("lang", "source", *(f"v.max_{n}" for n in LEAST_SPREAD))


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``: neither that nor a measure over its limit."""
    limits = limits.withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    joined = measured.join(limits, measured["lang"].eqNullSafe(limits["of_lang"]) & measured["source"].eqNullSafe(limits["of_source"]))
    within = reduce(Column.__and__, (F.col(n) <= F.col(f"max_{n}") for n in LEAST_SPREAD))
    return joined.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & within).drop("of_lang", "of_source")


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source, the counts of every whole text and the watched measures."""
    counted = docs.select("doc_id", "lang", "source", text_measures(F.col("text")).alias("m"))
    return counted.select("doc_id", "lang", "source", "m.*").withColumns(ratios())


def verdicts(docs: DataFrame) -> DataFrame:
    """The counts, limits and verdict of every row of ``docs`` (doc_id, text, lang, source).

    Null languages and sources are groups like others. Null and empty texts fail as too
    short. Repeated rows count, and are judged, one by one. An empty table gives no rows.
    """
    counts = written(measured(docs), "text-measures")
    return judge(counts, written(thresholds(sketches(counts)), "quality-thresholds"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, all columns unchanged."""
    rows = docs.select("lang", "source", F.struct(*docs.columns).alias("row"), text_measures(F.col("text")).alias("m"))
    counted = written(rows.select("lang", "source", "row", "m.*").withColumns(ratios()), "measured-documents")
    limits = written(thresholds(sketches(counted)), "quality-thresholds")
    return judge(counted, limits).where("kept").select(*(F.col(f"row.`{c}`") for c in docs.columns))
