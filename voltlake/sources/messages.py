"""The telemetry message codec: readings to JSON bodies and back.

Decoding stays inside the JVM.  Each body is parsed once by Jackson into a
struct whose twelve reading fields are VARIANTs, so every field keeps its JSON
type (string, number, boolean, null) and no value is coerced on the way in.
The body is parsed as the first of two array elements, the second being an end
marker, so anything but white space after the object is noticed, and a shape
check rejects bare scalars and arrays.

Two policies share that parse:

* ``parse_messages`` (the enriching stream) keeps a message only when its id
  is a non-empty string, its timestamp an ISO-8601 instant with an offset, and
  every other reading field a number, NaN, boolean (for the charging flag) or
  null.  Everything else is dropped without error.
* ``decode_messages_loose`` (the raw landing stream) keeps every object and
  turns each absent, null, NaN or wrongly typed field into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltlake.functions.columns import clean
from voltlake.schemas import READING_COLUMNS, READING_FIELDS

# Parser options: JSON strings must be double-quoted.
JSON_OPTIONS = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}

# ISO-8601 date and time to the second, optional fraction, and an offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$"

# One JSON object with only white space around it.
OBJECT_SHAPE = r"^\s*\{[\s\S]*\}\s*$"

NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"

_VARIANT_STRUCT = "array<struct<" + ", ".join(f"`{c}`: variant" for c in READING_COLUMNS) + ", `__end`: boolean>>"

# Writes each timestamp as UTC with microseconds and an explicit offset.
ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _variant_fields(text: Column) -> tuple[Column, Column]:
    """(object struct or NULL, True when text is exactly one JSON object)."""
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(',{"__end":true}]')), _VARIANT_STRUCT, JSON_OPTIONS)
    single = (F.size(parsed) == 2) & F.get(parsed, 1)["__end"] & text.rlike(OBJECT_SHAPE)
    return F.get(parsed, 0), F.coalesce(single, F.lit(False))


def _kind(field: Column) -> Column:
    return F.schema_of_variant(field)


def _text(value: Column) -> Column:
    return F.when(F.is_valid_utf8(value.cast("string")), value.cast("string"))


def _instant(text: Column) -> Column:
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def _decode(df: DataFrame, value: str) -> DataFrame:
    text = _text(F.col(value))
    obj, single = _variant_fields(text)
    return df.select("*", text.alias("_text"), obj.alias("_obj"), single.alias("_single"))


def _typed(obj: Column, name: str, dtype: T.DataType) -> tuple[Column, Column]:
    """(value or NULL, True when the field is absent, null or of the right type)."""
    field = obj[name]
    kind = _kind(field)
    if isinstance(dtype, T.DoubleType):
        number = F.when(kind.rlike(NUMERIC_TYPES), F.variant_get(field, "$", "double"))
        # The parser also reads infinities, which JSON numbers and NaN don't include.
        ok = kind.rlike(NUMERIC_TYPES) & (F.abs(number) != float("inf"))
        val = clean(F.when(ok, number))
    elif isinstance(dtype, T.BooleanType):
        ok = kind == "BOOLEAN"
        val = F.when(ok, F.variant_get(field, "$", "boolean"))
    elif isinstance(dtype, T.TimestampType):
        ok = kind == "STRING"
        val = F.when(ok, _instant(F.variant_get(field, "$", "string")))
    else:
        ok = kind == "STRING"
        val = F.when(ok, F.variant_get(field, "$", "string"))
    allowed = kind.isNull() | (kind == "VOID") | ok
    return val, allowed


def _fault(value: str) -> Column:
    """Why a decoded message is unusable, the first reason that applies; NULL if it is usable."""
    obj = F.col("_obj")
    vid = F.variant_get(obj["vehicle_id"], "$", "string")
    ts_text = F.variant_get(obj["timestamp"], "$", "string")
    good_id = (_kind(obj["vehicle_id"]) == "STRING") & (vid != "")
    good_time = (_kind(obj["timestamp"]) == "STRING") & _instant(ts_text).isNotNull()
    good_values, gap = F.lit(True), F.lit(False)
    for f in READING_FIELDS:
        gap = gap | obj[f.name].isNull()
        if f.name not in ("vehicle_id", "timestamp"):
            good_values = good_values & _typed(obj, f.name, f.dataType)[1]
    # A value that can't be decoded looks absent; only messages with a gap are read again to tell.
    plain = F.when(gap, F.from_json("_text", "map<string,string>", JSON_OPTIONS))
    failed = F.exists(F.array(*[obj[f.name].isNull() & F.try_element_at(plain, F.lit(f.name)).isNotNull() for f in READING_FIELDS]), lambda x: x)
    good_values = good_values & ~F.coalesce(gap & failed, F.lit(False))
    return (
        F.when(~F.is_valid_utf8(F.col(value).cast("string")), "invalid_utf8")
        .when(~F.col("_single"), "invalid_json")
        .when(~F.coalesce(good_id, F.lit(False)), "bad_id")
        .when(~F.coalesce(good_time, F.lit(False)), "bad_timestamp")
        .when(~F.coalesce(good_values, F.lit(False)), "bad_value")
    )


def parse_messages(df: DataFrame, value: str = "value", keep_columns: tuple[str, ...] = ()) -> DataFrame:
    """Decode message bodies into typed readings, dropping unusable messages.

    Kept: valid UTF-8 holding exactly one JSON object whose ``vehicle_id`` is a
    non-empty string, whose ``timestamp`` is an ISO-8601 instant with an
    offset, and whose other reading fields are numbers (NaN allowed), the
    charging flag a boolean, or null.  Unknown keys are ignored; timestamps
    are converted to UTC; absent, null and NaN values become NULL.  Works on
    batch and streaming DataFrames alike.  ``keep_columns`` of the delivery, such as its
    publish time, follow the reading columns.
    """
    obj = F.col("_obj")
    cols = [_typed(obj, f.name, f.dataType)[0].alias(f.name) for f in READING_FIELDS]
    return _decode(df, value).where(_fault(value).isNull()).select(*cols, *keep_columns)


def unusable_messages(df: DataFrame, value: str = "value") -> DataFrame:
    """The messages that ``parse_messages`` drops, as delivered, each with its ``reason``.

    The reason is ``invalid_utf8``, ``invalid_json``, ``bad_id``, ``bad_timestamp`` or
    ``bad_value``, the first that applies.  A NULL body is no JSON.
    """
    return _decode(df, value).select(*df.columns, _fault(value).alias("reason")).where("reason is not null")


def decode_messages_loose(df: DataFrame, value: str = "value") -> DataFrame:
    """Land every JSON object by field name; bad or missing fields become NULL.

    Only bodies that are not valid UTF-8 or not exactly one JSON object are
    skipped.  No field is required.
    """
    decoded = _decode(df, value)
    obj = F.col("_obj")
    cols = [_typed(obj, f.name, f.dataType)[0].alias(f.name) for f in READING_FIELDS]
    return decoded.where(F.col("_single")).select(*cols)


def encode_messages(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Readings as UTF-8 JSON message bodies, one per reading.

    ``value`` holds exactly the twelve reading keys in canonical order; NULL
    and NaN are written as JSON null and the timestamp as ISO-8601 UTC with
    microseconds and offset, independent of the session time zone.  With
    ``limit`` the first ``limit`` readings by vehicle and time are kept, a
    top-k that Spark runs as a per-partition heap, not a full sort.
    """
    if limit is not None:
        df = df.orderBy(F.col("vehicle_id").asc_nulls_first(), F.col("timestamp").asc_nulls_first()).limit(int(limit))
    # UTC wall time counted from the epoch, so no session time zone plays a part.
    seconds = (F.unix_micros("timestamp").cast("decimal(24,0)") / F.lit(1_000_000).cast("decimal(8,0)")).cast("decimal(18,6)")
    utc_wall = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    ts_text = F.concat(F.date_format(utc_wall, ISO_UTC_FORMAT), F.lit("+00:00"))
    fields = []
    for f in READING_FIELDS:
        if f.name == "timestamp":
            fields.append(ts_text.alias("timestamp"))
        elif isinstance(f.dataType, T.DoubleType):
            fields.append(clean(F.col(f.name).cast("double")).alias(f.name))
        else:
            fields.append(F.col(f.name).cast(f.dataType).alias(f.name))
    body = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return df.select(
        F.col("vehicle_id").cast("string").alias("vehicle_id"),
        F.col("timestamp").cast("timestamp").alias("timestamp"),
        body.alias("value"),
    )
