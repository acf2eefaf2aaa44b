"""Change messages that carry their own schemas: typed rows of any captured table.

Key and value are JSON objects ``{schema, payload}``. The value's schema lists the fields of
the row images with their types, so no table needs to be declared here and a table may change
its columns at any time. A logical type goes by the last part of its name: ``Date`` is days
since 1970-01-01, ``MicroTimestamp`` microseconds since then, ``Decimal`` the base64 of a
big-endian two's-complement integer, with its scale beside it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalflow.functions.evaluation import let, once
from vitalflow.functions.json_codec import decode_text, is_json_object
from vitalflow.operators.changes import CHANGE_OPS
from vitalflow.operators.ordered import with_preceding

_FIELDS = "array<struct<field: string, type: string, name: string, parameters: map<string, string>>>"
_VALUE = (f"schema struct<fields: array<struct<field: string, fields: {_FIELDS}>>>, "
          "payload struct<op: string, source: struct<table: string, lsn: bigint>, after: map<string, variant>>")
_KEY = f"schema struct<fields: {_FIELDS}>, payload map<string, variant>"

INTEGERS = {"int16": "smallint", "int32": "int", "int64": "bigint"}
QUOTED = ("string", "Date", "MicroTimestamp")
_EXACT = "decimal(38, 0)"
_DAY = 86_400_000_000


def _described(fields: Column) -> Column:
    """Each field's ``name`` and ``type``; decimals have their scale in brackets."""
    def described(f: Column) -> Column:
        logical = F.substring_index(f["name"], ".", -1)
        decimal = F.concat(F.lit("Decimal("), f["parameters"]["scale"], F.lit(")"))
        kind = F.when(logical == "Decimal", F.coalesce(decimal, logical)).otherwise(F.coalesce(logical, f["type"]))
        return F.struct(f["field"].alias("name"), kind.alias("type"))
    return F.transform(fields, described)


def _micros_text(micros: Column) -> Column:
    """``yyyy-mm-ddThh:mm:ss.ffffff``, whatever the session's time zone."""
    of_day = F.pmod(micros, F.lit(_DAY))
    part = lambda unit, size, width: F.lpad(F.pmod(F.floor(of_day / unit), F.lit(size)).cast("string"), width, "0")
    day = F.date_from_unix_date(((micros - of_day) / _DAY).cast("int")).cast("string")
    return F.concat(day, F.lit("T"), part(3_600_000_000, 24, 2), F.lit(":"), part(60_000_000, 60, 2), F.lit(":"),
                    part(1_000_000, 60, 2), F.lit("."), part(1, 1_000_000, 6))


def _decimal_text(encoded: Column, scale: Column) -> Column:
    """The decimal with all digits of its scale; NULL if it has more than 38 digits."""
    digits = F.hex(F.try_to_binary(encoded, F.lit("base64")))
    filler = F.when(digits.rlike("^[89A-F]"), "F").otherwise("0")
    wide = F.when(F.length(digits).between(1, 32), F.concat(F.repeat(filler, F.lit(32) - F.length(digits)), digits))
    high, low = F.conv(F.substring(wide, 1, 16), 16, -10).cast(_EXACT), F.conv(F.substring(wide, 17, 16), 16, 10).cast(_EXACT)
    whole = F.try_add(F.try_multiply(high, F.lit(str(2**64)).cast(_EXACT)), low)

    def pointed(number: Column) -> Column:
        plain = F.regexp_replace(number, "^-", "")
        padded = F.lpad(plain, F.greatest(scale + 1, F.length(plain)), F.lit("0"))
        return let(padded, lambda text: F.concat(
            F.when(number.startswith("-"), "-").otherwise(""), F.substring(text, F.lit(1), F.length(text) - scale),
            F.when(scale > 0, F.concat(F.lit("."), F.substring(text, F.length(text) - scale + 1, scale))).otherwise("")))

    return let(whole.cast("string"), pointed)


def _text(value: Column, kind: Column) -> Column:
    """A value as text by its type; NULL if there's none, or if it isn't of that type."""
    whole, string = F.try_variant_get(value, "$", "bigint"), F.try_variant_get(value, "$", "string")

    def text(found: Column) -> Column:
        integer = F.when(found == "BIGINT", whole)
        size = F.element_at(F.create_map(*(F.lit(x) for name, bits in (("int16", 15), ("int32", 31), ("int64", 63)) for x in (name, 2**bits - 1))), kind)
        return (F.when(kind == "string", F.when(found == "STRING", string))
                .when(kind == "boolean", F.when(found == "BOOLEAN", F.to_json(value)))
                .when(kind == "double", F.when(found.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.to_json(value)))
                .when(kind == "Date", F.date_from_unix_date(integer.try_cast("int")).cast("string"))
                .when(kind == "MicroTimestamp", let(integer, _micros_text))
                .when(kind.startswith("Decimal("), F.when(found == "STRING", _decimal_text(string, F.regexp_extract(kind, r"\((\d+)\)", 1).try_cast("int"))))
                .when(kind.isin(*INTEGERS), F.when(integer.between(-size - 1, size), integer.cast("string"))))

    return let(F.schema_of_variant(value), text)


def _known(kind: Column) -> Column:
    return kind.isin(*INTEGERS, *QUOTED, "boolean", "double") | kind.rlike(r"^Decimal\(\d+\)$")


def _missing(value: Column) -> Column:
    return value.isNull() | (F.schema_of_variant(value) == "VOID")


def _json_string(text: Column) -> Column:
    listed = F.to_json(F.array(text))
    return F.substring(listed, F.lit(2), F.length(listed) - 2)


def _typed(image: Column, columns: Column) -> Column:
    """Per column its ``name``, ``text``, ``quoted`` and whether the value is ``bad``."""
    def checked(value: Column, c: Column) -> Column:
        return let(_text(value, c["type"]), lambda text: F.struct(
            c["name"].alias("name"), text.alias("text"), (c["type"].isin(*QUOTED) | c["type"].startswith("Decimal")).alias("quoted"),
            (text.isNull() & ~_missing(value)).alias("bad")))

    return F.transform(columns, lambda c: let(F.try_element_at(image, c["name"]), lambda value: checked(value, c)))


def _as_json(fields: Column) -> Column:
    value = lambda f: F.coalesce(F.when(f["quoted"], _json_string(f["text"])).otherwise(f["text"]), F.lit("null"))
    return F.concat(F.lit("{"), F.array_join(F.transform(fields, lambda f: F.concat(_json_string(f["name"]), F.lit(":"), value(f))), ","), F.lit("}"))


def read_envelopes(messages: DataFrame) -> DataFrame:
    """Messages with a value, and what they say: ``table``, ``seq``, ``op`` and ``columns``.

    ``columns`` lists the name and type of every column of the table at that change. What a
    message lacks is NULL. ``value`` and ``key`` are kept, as text.
    """
    text = messages.where(F.col("value").isNotNull()).select("topic", "partition", "offset", decode_text("key").alias("key"), decode_text("value").alias("value"))
    parsed = once(text, F.when(is_json_object(F.col("value")), F.from_json("value", _VALUE)), "envelope")
    image = F.get(F.filter("envelope.schema.fields", lambda f: f["field"] == "after"), F.lit(0))
    return parsed.select("topic", "partition", "offset", "key", "value", F.col("envelope.payload.source.table").alias("table"),
                         F.col("envelope.payload.source.lsn").alias("seq"), F.col("envelope.payload.op").alias("op"),
                         _described(image["fields"]).alias("columns"), F.col("envelope.payload.after").alias("after"),
                         F.col("envelope").isNotNull().alias("readable"))


def decode_tables(messages: DataFrame) -> DataFrame:
    """Changes of any captured table: ``table``, ``seq``, ``op``, ``row_key``, ``row``, ``columns``.

    ``row_key`` holds the key's values as text, ``row`` the new row as a JSON object: dates and
    timestamps in ISO form, decimals as text with all their digits, NULLs kept. ``reason`` says why a
    message can't be used, else it's NULL: ``unreadable`` (not a JSON object, or no change), ``no_schema``,
    ``no_key``, ``unknown_type`` (of a column) or ``bad_value`` (one not of its column's type).
    Messages without a value change nothing and are left out.
    """
    read = once(read_envelopes(messages), F.when(is_json_object(F.col("key")), F.from_json("key", _KEY)), "named")
    keyed = read.withColumn("key_columns", _described(F.col("named.schema.fields")))
    typed = once(keyed, F.struct(_typed(F.col("after"), F.col("columns")).alias("row"), _typed(F.col("named.payload"), F.col("key_columns")).alias("key")), "typed")
    unknown = lambda columns: F.exists(columns, lambda c: ~F.coalesce(_known(c["type"]), F.lit(False)))
    bad = lambda fields: F.exists(fields, lambda f: f["bad"])
    changes = F.col("op").isin(*CHANGE_OPS) & F.col("seq").isNotNull() & F.col("table").isNotNull() & ((F.col("op") == "d") | F.col("after").isNotNull())
    reason = (F.when(~F.col("readable"), "unreadable")
              .when(F.col("columns").isNull(), "no_schema")
              .when(~F.coalesce(changes, F.lit(False)), "unreadable")
              .when(F.coalesce(F.size("key_columns"), F.lit(0)) < 1, "no_key")
              .when(unknown(F.col("columns")) | unknown(F.col("key_columns")), "unknown_type")
              .when(F.coalesce(bad(F.col("typed.row")), F.lit(False)) | F.coalesce(bad(F.col("typed.key")), F.lit(False)), "bad_value"))
    return typed.select("topic", "partition", "offset", "key", "value", "table", "seq", "op", F.transform("typed.key", lambda f: f["text"]).alias("row_key"),
                        F.when(F.col("op") != "d", _as_json(F.col("typed.row"))).alias("row"), "columns", reason.alias("reason"))


def schema_changes(messages: DataFrame) -> DataFrame:
    """Which columns of each table appeared, vanished or changed their type, and when.

    One row per column that differs from the table's change before: ``table``, ``seq``, ``field``,
    ``old_type`` (NULL if new) and ``new_type`` (NULL if gone). A table's first change brings in all
    its columns. The order of columns doesn't matter, nor do types that rows can't be decoded from.
    """
    described = read_envelopes(messages).where("columns IS NOT NULL AND table IS NOT NULL AND seq IS NOT NULL")
    sets = described.groupBy("table", "seq").agg(F.min(F.to_json(F.array_sort("columns"))).alias("columns"))
    types = lambda text: F.coalesce(F.map_from_entries(F.from_json(text, "array<struct<name: string, type: string>>")), F.create_map().cast("map<string, string>"))
    changed = with_preceding(sets, ["table"], ["seq"], "columns", "before").where(~F.col("columns").eqNullSafe(F.col("before")))
    both = changed.select("table", "seq", types("before").alias("old"), types("columns").alias("new"))
    fields = both.select("*", F.explode(F.array_union(F.map_keys("old"), F.map_keys("new"))).alias("field"))
    compared = fields.select("table", "seq", "field", F.try_element_at("old", "field").alias("old_type"), F.try_element_at("new", "field").alias("new_type"))
    return compared.where("NOT (old_type <=> new_type)")


def common_type(kinds: Iterable[str]) -> T.DataType:
    """The narrowest column type that holds values of all ``kinds`` exactly; text if none does."""
    kinds = set(kinds)
    if kinds <= INTEGERS.keys():
        return {"int16": T.ShortType(), "int32": T.IntegerType(), "int64": T.LongType()}[max(kinds)]
    if kinds <= {"double", "int16", "int32"}:
        return T.DoubleType()
    if all(k.startswith("Decimal(") or k in INTEGERS for k in kinds):
        return T.DecimalType(38, max(int(k[8:-1]) for k in kinds if k not in INTEGERS))
    single = {"boolean": T.BooleanType(), "Date": T.DateType(), "MicroTimestamp": T.TimestampNTZType()}
    return single.get(next(iter(kinds)), T.StringType()) if len(kinds) == 1 else T.StringType()


def typed_rows(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """``row`` objects as columns of ``schema``."""
    return rows.select(F.from_json("row", schema, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "dateFormat": "yyyy-MM-dd"}).alias("row")).select("row.*")
