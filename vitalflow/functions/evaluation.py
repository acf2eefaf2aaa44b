"""Control over how often Spark evaluates an expensive expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def once(df: DataFrame, value: Column, alias: str) -> DataFrame:
    """``df`` with ``value`` added as column ``alias``, computed exactly once per row.

    The value goes through a one-element array and ``inline``. Filters above a generator
    are not pushed below it, so a later predicate on one field does not make Spark
    re-run an expensive parser once for every field it references.
    """
    return df.select("*", F.inline(F.array(F.struct(value.alias(alias)))))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often ``body`` uses it.

    Inside lambda functions Spark doesn't share common subexpressions.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
