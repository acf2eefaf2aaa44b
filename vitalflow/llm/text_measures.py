"""Word measures of texts as Spark expressions.

Words are runs of characters other than the ASCII white space (space, tab to carriage
return). Every measure of a null text is that of an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACES = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), _SPACES), lambda w: w != "")


def count_words(text: Column) -> Column:
    """The number of words, without building them all."""
    marks = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\x20\x09-\x0D]+", "w")
    return F.length(F.regexp_replace(marks, r"[^w]+", "")).cast("long")


def count_matching(text: Column, characters: str) -> Column:
    """How many characters of the text are in the regular-expression class ``characters``."""
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), f"[^{characters}]+", "")).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line of the text."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def repeated_window_words(words: Column, length: int) -> Column:
    """Words that lie in a window of ``length`` words found twice or more among ``words``.

    Windows are compared by a 64-bit hash. Most texts repeat none, which the count of
    distinct hashes shows; only the others sort theirs to find the repeated ones.
    """
    def windows(words: Column) -> Column:
        starts = F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(length))))

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(placed: Column) -> Column:
            same = lambda x, k: F.coalesce(F.get(placed, k)["h"] == x["h"], F.lit(False))
            found = F.array_sort(F.transform(F.filter(placed, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))
            # Each repeated window adds the words up to the next one's start, its length at most.
            start = F.struct(F.lit(-length).alias("last"), F.lit(0).cast("long").alias("n"))
            step = lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(F.lit(length), i - s["last"])).alias("n"))
            return F.aggregate(found, start, step, lambda s: s["n"])

        return bound(placed, repeats)

    hashes = bound(F.transform(words, lambda w: F.xxhash64(w)), windows)
    return bound(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(covered(h)))


def bound(value: Column, body) -> Column:
    """``body`` of ``value``, which is evaluated once although ``body`` uses it often."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
