"""JSON and text codecs for topic messages, as Column expressions.

Encoding uses Spark's ``to_json``: NULL fields are omitted, dates are written as
``yyyy-mm-dd``, timestamps in ISO 8601 to the microsecond with their offset, bytes as
base64 text, NaN as the string ``"NaN"``, large doubles in exponent form. Decoding uses
``from_json`` with a fixed schema, binding fields by exact, case-sensitive name; unknown
fields are ignored and a wrongly typed field becomes NULL (quoted numbers are not coerced,
the strings NaN and Infinity are). Dates must be ``yyyy-mm-dd``: the format is set
explicitly, which turns off Spark's lenient fallback parser.

The validity checks also parse the value as a VARIANT, which keeps the JSON type of every
field, so a text column holding a number can be told from one holding a string.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalflow.functions.evaluation import once
from vitalflow.schemas import OBSERVATION

JSON_READ_OPTIONS = {"dateFormat": "yyyy-MM-dd", "mode": "PERMISSIVE"}
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def encode_json(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """All (or the given) columns of a row packed into one JSON object, as a string."""
    cols = list(columns) if columns is not None else df.columns
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"timestampFormat": TIMESTAMP_FORMAT})


def to_values(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One-column frame ``value`` holding each row as a JSON object."""
    return df.select(encode_json(df, columns).alias("value"))


def decode_text(col: str | Column) -> Column:
    """Bytes read as UTF-8 text; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(T.StringType())


def is_json_object(text: Column) -> Column:
    """Whether the text is one JSON object and nothing else.

    Parsers stop at the end of the first value, so the text is counted as an array's first
    element before another one: anything after the object breaks the array or its length.
    """
    closed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{") & closed, F.lit(False))


def _text_as_variant(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.VariantType() if isinstance(f.dataType, T.StringType) else f.dataType) for f in schema.fields])


def _field(parsed: Column, f: T.StructField) -> Column:
    """A field of a value parsed by ``_text_as_variant``; text comes from JSON strings only."""
    v = parsed[f.name]
    if isinstance(f.dataType, T.StringType):
        v = F.when(F.schema_of_variant(v) == F.lit("STRING"), F.try_variant_get(v, "$", "string"))
    return v.alias(f.name)


def decode_json(value: str | Column, schema: T.StructType = OBSERVATION) -> Column:
    """Parse a JSON text into a struct of ``schema``; unusable values give NULL fields."""
    c = F.col(value) if isinstance(value, str) else value
    return F.from_json(c, schema, JSON_READ_OPTIONS)


def decode_observations(df: DataFrame, value_col: str = "value",
                        keep: Sequence[str] = (),
                        schema: T.StructType = OBSERVATION) -> DataFrame:
    """Decode a text or binary JSON column into typed observation columns.

    ``keep`` names columns of ``df`` to carry in front of the decoded ones. Parsing with a
    narrower ``schema`` (for example only the columns a report reads) prunes the work of
    the JSON parser. Each value is parsed once: the parse sits behind a one-element
    ``inline``, so a later filter on one field does not parse the value again.
    """
    text = decode_text(value_col) if isinstance(df.schema[value_col].dataType, T.BinaryType) \
        else F.col(value_col)
    parsed = df.select(*keep, F.inline(F.array(F.struct(F.when(is_json_object(text), decode_json(text, _text_as_variant(schema))).alias("__obs")))))
    return parsed.select(*keep, *[_field(F.col("__obs"), f) for f in schema.fields])


CORRUPT_RECORD = "_corrupt_record"


def decode_json_flagged(value: str | Column, schema: T.StructType = OBSERVATION) -> Column:
    """Like ``decode_json``, plus a ``_corrupt_record`` field that holds the text of any
    value the parser could not bind cleanly (bad numbers, bad dates, broken JSON)."""
    c = F.col(value) if isinstance(value, str) else value
    flagged = T.StructType(schema.fields + [T.StructField(CORRUPT_RECORD, T.StringType(), True)])
    return F.from_json(c, flagged, {**JSON_READ_OPTIONS, "columnNameOfCorruptRecord": CORRUPT_RECORD})


def _text_field_ok(v: Column, name: str) -> Column:
    """True when a top-level field is absent, null or a JSON string."""
    kind = F.schema_of_variant(F.variant_get(v, f"$['{name}']", "variant"))
    return kind.isNull() | kind.isin("VOID", "STRING")


def message_problems(df: DataFrame, value_col: str = "value",
                     schema: T.StructType = OBSERVATION,
                     date_col: str | None = "date") -> DataFrame:
    """``df`` with ``reason``: why each JSON value cannot be used as a row of ``schema``.

    ``not_object`` when the value is NULL, empty or not one JSON object; ``bad_field``
    when a named field holds a value of the wrong JSON type (a text column needs a string,
    a number column a JSON number or a NaN/Infinity string, a date a ``yyyy-mm-dd``
    string); ``no_date`` when no usable ``date_col`` results; NULL when usable.

    Number and date fields are checked by the typed parse itself, which flags what it
    cannot bind; text fields are checked on a VARIANT parse, which keeps JSON types. Both
    parses run once per value.
    """
    text = F.col(value_col)
    parsed = F.struct(is_json_object(text).alias("o"), F.try_parse_json(text).alias("v"), decode_json_flagged(text, schema).alias("d"))
    staged = once(df, parsed, "__parsed")
    v, decoded = F.col("__parsed.v"), F.col("__parsed.d")
    is_object = F.col("__parsed.o") & v.isNotNull()
    fields_ok = decoded[CORRUPT_RECORD].isNull()
    for f in schema.fields:
        if isinstance(f.dataType, T.StringType):
            fields_ok = fields_ok & _text_field_ok(v, f.name)
    no_date = decoded[date_col].isNull() if date_col is not None else F.lit(False)
    reason = (
        F.when(~is_object, F.lit("not_object"))
        .when(~fields_ok, F.lit("bad_field"))
        .when(no_date, F.lit("no_date"))
    )
    return staged.withColumn("reason", reason).drop("__parsed")
