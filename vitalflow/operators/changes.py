"""Row-level change events of captured tables: decoding, routing, folding into state.

A change message carries an envelope ``{before, after, source{schema, table, lsn, ...},
op, ts_ms}``, either as the whole value or under ``payload`` when wrapped as
``{schema, payload}``. ``op`` is ``r`` (snapshot read) or ``c`` (create), ``u`` (update)
or ``d`` (delete); ``source.lsn`` is the commit-ordered sequence number. A NULL value (a
tombstone) or an unparseable one carries no change.

Folding a log into current state keeps, per key, the change with the greatest sequence
number; a delete removes the key. The fold is one ``max_by`` aggregation, which Spark
computes partially before the shuffle, so a key that holds a large share of the log
never reaches one task whole. Arrival order does not matter, only the sequence number.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalflow.functions.evaluation import once
from vitalflow.functions.json_codec import decode_text, is_json_object
from vitalflow.operators.digests import part_digests
from vitalflow.operators.ordered import with_preceding
from vitalflow.schemas import CHANGE_ENVELOPE, OBSERVATION_COLUMNS

CREATE_OPS = ("r", "c")
CHANGE_OPS = ("r", "c", "u", "d")
OBSERVATION_KEY = ("location", "date")

#: Groups of keys whose digests are compared before rows are. Those that differ are broadcast,
#: one number each, so this bounds the broadcast to a few megabytes.
KEY_GROUPS = 1 << 18

_HEADER = [f for f in CHANGE_ENVELOPE.fields if f.name not in ("before", "after")]
_RAW_IMAGES = [T.StructField("before", T.StringType(), True), T.StructField("after", T.StringType(), True)]


def _envelope(images: str | None) -> T.StructType:
    """The envelope schema to parse: header fields, plus typed or raw images."""
    if images == "typed":
        fields = list(CHANGE_ENVELOPE.fields)
    elif images == "raw":
        fields = _HEADER + _RAW_IMAGES
    elif images is None:
        fields = list(_HEADER)
    else:
        raise ValueError(f"images must be 'typed', 'raw' or None, not {images!r}")
    inner = T.StructType(fields)
    return T.StructType(fields + [T.StructField("payload", inner, True)])


def change_topics(messages: DataFrame, topic_prefix: str = "covid.public.") -> DataFrame:
    """Messages of the change topics, recognised by their topic prefix."""
    return messages.where(F.col("topic").startswith(topic_prefix))


def typed_image(image: Column) -> Column:
    """A row image as an observation struct: the day number becomes a date."""
    fields = []
    for name in OBSERVATION_COLUMNS:
        v = image[name]
        if name == "date":
            v = F.date_from_unix_date(v)
        fields.append(v.alias(name))
    return F.when(image.isNotNull(), F.struct(*fields))


def decode_changes(messages: DataFrame, images: str | None = "typed") -> DataFrame:
    """Change events, one per usable change message.

    Columns: ``topic``, ``partition``, ``offset``, ``schema``, ``table``, ``seq``,
    ``op`` and ``ts_ms``, plus the row images: with ``images="typed"`` ``before`` and ``after`` as
    observation structs bound by field name (NULL when absent); with ``images="raw"``
    ``before_json`` and ``after_json``, the images' JSON text, for questions about their
    field names; with ``images=None`` no images, and the parser skips them.
    """
    text = decode_text("value")
    parsed = F.when(is_json_object(text), F.from_json(text, _envelope(images)))
    df = once(messages.select("topic", "partition", "offset", "value"), parsed, "__env")
    env = F.col("__env")
    wrapped = env["payload"]["op"].isNotNull()

    def pick(*path: str) -> Column:
        inner, outer = env["payload"], env
        for name in path:
            inner, outer = inner[name], outer[name]
        return F.when(wrapped, inner).otherwise(outer)

    cols = [pick("source", "schema").alias("schema"), pick("source", "table").alias("table"),
            pick("source", "lsn").alias("seq"), pick("op").alias("op"), pick("source", "ts_ms").alias("ts_ms")]
    if images == "typed":
        cols += [typed_image(pick("before")).alias("before"), typed_image(pick("after")).alias("after")]
    elif images == "raw":
        cols += [pick("before").alias("before_json"), pick("after").alias("after_json")]
    out = df.select("topic", "partition", "offset", *cols)
    return out.where(F.col("op").isin(*CHANGE_OPS) & F.col("seq").isNotNull())


def route_changes(changes: DataFrame, tables: Sequence[str] = ("covid_data",),
                  prefix: str = "covid") -> DataFrame:
    """Changes of allow-listed tables, each named with its topic ``prefix.schema.table``.

    One row per distinct (table, seq): ``topic``, ``table``, ``seq``, ``op``.
    """
    kept = changes.where(F.col("table").isin(*tables))
    named = kept.select(
        F.concat_ws(".", F.lit(prefix), F.col("schema"), F.col("table")).alias("topic"),
        "table", "seq", "op",
    )
    return named.dropDuplicates(["table", "seq"])


def change_key(changes: DataFrame, key: Sequence[str] = OBSERVATION_KEY) -> list[Column]:
    """Key columns of each change: from the after image, or the before image on deletes."""
    image = F.when(F.col("op") == F.lit("d"), F.col("before")).otherwise(F.col("after"))
    return [image[k].alias(k) for k in key]


def latest_changes(changes: DataFrame, key: Sequence[str] = OBSERVATION_KEY) -> DataFrame:
    """Per key, the change with the greatest sequence number, deletes included.

    Columns: the key, ``seq``, ``op`` and ``after``. Keeping deletes lets a later batch
    tell that a lower-numbered update of a deleted key is stale.
    """
    keyed = changes.select(*change_key(changes, key), "seq", "op", "after")
    latest = keyed.groupBy(*key).agg(
        F.max_by(F.struct("seq", "op", "after"), F.col("seq")).alias("__w"))
    return latest.select(*key, "__w.seq", "__w.op", "__w.after")


def row_versions(changes: DataFrame, key: Sequence[str] = OBSERVATION_KEY) -> DataFrame:
    """Every version each row has had: its columns, ``valid_from``, ``valid_to``, ``committed_at``.

    A version holds from its change's sequence number up to that of the key's next change,
    a delete included; the last has no end. Changes with the same number are one. Only keys and
    numbers are put in order, and a key with many changes is shared by several tasks.
    """
    rows = changes.select(*[k.alias(f"__{name}") for k, name in zip(change_key(changes, key), key)],
                          "seq", "op", "after", "ts_ms").dropDuplicates(["seq"])
    order = rows.select(*[f"__{name}" for name in key], "seq", F.col("seq").cast("string").alias("text"))
    following = with_preceding(order, [f"__{name}" for name in key], [F.desc("seq")], "text", "next")
    ends = following.select("seq", F.col("next").cast("bigint").alias("valid_to"))
    return rows.where(F.col("op") != F.lit("d")).join(ends, "seq").select(
        "after.*", F.col("seq").alias("valid_from"), "valid_to", F.timestamp_millis("ts_ms").alias("committed_at"))


def disagreements(table: DataFrame, state: DataFrame, key: Sequence[str] = OBSERVATION_KEY) -> DataFrame:
    """Keys on which ``table`` and ``state`` disagree: the key, ``status`` and ``fields``.

    ``state`` has one row per key; ``table`` may repeat rows. ``missing`` keys are only in
    ``table``, ``extra`` ones only in ``state``; ``different`` ones have a row in ``table``
    that differs, in the columns listed. NULLs compare equal. The columns that differ are
    bits of one number until the end, so a key with many rows is merged before the shuffle.
    """
    columns = OBSERVATION_COLUMNS
    t = table.select(*columns, F.lit(True).alias("present")).alias("t")
    s = state.select(*columns, F.lit(True).alias("present")).alias("s")
    both = t.join(s, reduce(and_, [F.col(f"t.{k}").eqNullSafe(F.col(f"s.{k}")) for k in key]), "full_outer")
    bits = [F.when(F.col(f"t.{c}").eqNullSafe(F.col(f"s.{c}")), 0).otherwise(1 << i).cast("long") for i, c in enumerate(columns)]
    status = (F.when(F.col("s.present").isNull(), "missing").when(F.col("t.present").isNull(), "extra").otherwise("different"))
    own = [F.when(F.col("t.present"), F.col(f"t.{k}")).otherwise(F.col(f"s.{k}")).alias(k) for k in key]
    compared = both.select(*own, status.alias("status"), reduce(lambda a, b: a + b, bits).alias("bits"))
    found = compared.where("status <> 'different' OR bits <> 0").groupBy(*key, "status").agg(F.bit_or("bits").alias("bits"))
    named = F.array_compact(F.array(*[F.when(F.getbit("bits", F.lit(i)) == 1, F.lit(c)) for i, c in enumerate(columns)]))
    return found.select(*key, "status", F.when(F.col("status") == "different", named).alias("fields"))


def live_rows(latest: DataFrame) -> DataFrame:
    """The current rows of a folded log: the after image of every non-deleted key."""
    return latest.where(F.col("op") != F.lit("d")).select(
        *[F.col(f"after.{c}").alias(c) for c in OBSERVATION_COLUMNS], "seq")


def apply_changes(changes: DataFrame, key: Sequence[str] = OBSERVATION_KEY) -> DataFrame:
    """Fold a change log into current state: 56 observation columns and the winning seq."""
    return live_rows(latest_changes(changes, key))


def schema_history(changes: DataFrame) -> DataFrame:
    """Each distinct set of row field names per table, where it first appears and how often.

    The names come from the after image, or the before image when after is NULL, sorted
    by code point. ``changes`` must be decoded with ``images="raw"``.
    """
    image = F.coalesce(F.col("after_json"), F.col("before_json"))
    named = changes.select("table", "seq", F.array_sort(F.json_object_keys(image)).alias("fields"))
    return (
        named.where(F.col("fields").isNotNull())
        .groupBy("table", "fields")
        .agg(F.min("seq").alias("first_seq"), F.count_distinct("seq").alias("changes"))
    )


def capture_changes(old: DataFrame, new: DataFrame, key: Sequence[str] = OBSERVATION_KEY,
                    columns: Sequence[str] = OBSERVATION_COLUMNS) -> DataFrame:
    """Net row-level changes from snapshot ``old`` to snapshot ``new``.

    The key, ``op`` (``c``, ``u`` or ``d``), ``before`` and ``after`` images (NULL where
    absent) and ``copies``, the number of equal rows that changed so. Rows are counted
    before they are compared, so a key may have several rows, repeated or conflicting:
    taking ``copies`` of every ``before`` out of ``old`` and putting as many of every
    ``after`` in gives ``new``. A key where one row was replaced by one other is an update;
    all else is deletes and creates. NULL key parts compare equal.

    Digests of groups of keys are compared first, and only rows of groups that differ are
    shuffled: none for equal snapshots. Both are read twice for that.
    """
    def signed(df: DataFrame, sign: int) -> DataFrame:
        return df.select(*columns).select(F.struct(*columns).alias("row"), F.lit(sign).cast("long").alias("moved"))

    both = signed(old, -1).unionByName(signed(new, 1))
    group = F.pmod(F.xxhash64(*[F.col(f"row.{k}") for k in key]), F.lit(KEY_GROUPS))
    flat = both.select("row.*", F.col("moved").alias("__moved"), group.alias("__group"))
    changed = part_digests(flat, F.col("__group"), columns, F.col("__moved")).where("rows <> 0 OR digest <> 0")
    moved = (both.join(F.broadcast(changed.select("part")), group == F.col("part"), "left_semi")
             .groupBy("row").agg(F.sum("moved").alias("moved")).where(F.col("moved") != 0)
             .select(*[F.col(f"row.{k}").alias(k) for k in key], "row", "moved"))
    replaced = (moved.groupBy(*key)
                .agg(F.count("*").alias("rows"), F.sum("moved").alias("growth"))
                .where((F.col("rows") == 2) & (F.col("growth") == 0))
                .select(*[F.col(k).alias(f"__{k}") for k in key]))
    same_key = reduce(and_, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in key])
    row = lambda kept: F.when(kept, F.col("row"))
    gone, came = F.col("moved") < 0, F.col("moved") > 0
    updates = (moved.join(replaced, same_key, "left_semi").groupBy(*key)
               .agg(F.lit("u").alias("op"), F.min_by("row", "moved").alias("before"),
                    F.max_by("row", "moved").alias("after"), F.max("moved").alias("copies")))
    others = moved.join(replaced, same_key, "left_anti").select(
        *key, F.when(came, F.lit("c")).otherwise(F.lit("d")).alias("op"),
        row(gone).alias("before"), row(came).alias("after"), F.abs("moved").alias("copies"))
    return updates.unionByName(others)
