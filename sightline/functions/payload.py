"""Column expressions that turn a capture payload into typed fields.

Everything here is a built-in Spark expression, so it runs inside the JVM
under whole-stage code generation and works the same on batch and
streaming DataFrames.

Status of a payload (the first rule that applies):

* ``empty``: no value, only white space, or the JSON literal ``null``;
* ``malformed``: bytes that are not UTF-8, text that is not exactly one
  JSON object, ``captureFaces`` that is not an array of objects or nulls,
  or a face whose ``vids`` is not an array of scalars;
* ``no_faces``: ``captureFaces`` absent or null;
* ``ok``: everything else, including ``captureFaces: []``.

The accepted JSON dialect is standard JSON plus single-quoted strings and
unquoted field names. A repeated field name keeps its last value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fields read from a capture message. Scalars land in STRING fields as their
# JSON text (strings unquoted), arrays and objects as compact JSON.
MESSAGE_SCHEMA = (
    "cameraId STRING, captureTime STRING, orgIds STRING, "
    "captureFaces ARRAY<STRUCT<vids: ARRAY<STRING>>>"
)

# The same faces with ``vids`` elements as VARIANT, whose kind tells a
# string that merely starts with a bracket from a nested array or object.
_FACES_KINDS_SCHEMA = "m ARRAY<STRUCT<captureFaces: ARRAY<STRUCT<vids: ARRAY<VARIANT>>>>>"

# The payload is parsed wrapped as {"m": [<payload>], "_end": 1}. Text after the
# closing brace of the payload then breaks the wrapper or adds an element to ``m``,
# while plain from_json would silently ignore it.
_WRAPPED_SCHEMA = f"m ARRAY<STRUCT<{MESSAGE_SCHEMA}>>, _end INT, _corrupt STRING"

# Same wrapper, with every top-level field kept as VARIANT to see its JSON kind.
_SHAPE_SCHEMA = (
    "m ARRAY<STRUCT<cameraId VARIANT, captureTime VARIANT, orgIds VARIANT, "
    "captureFaces VARIANT>>, _end INT, _corrupt STRING"
)

# Top-level members one by one, repeated names included.
_MEMBERS_SCHEMA = "m ARRAY<MAP<STRING, VARIANT>>, _end INT, _corrupt STRING"

# What precedes a number outside of strings (whole strings, names, other characters), then the number.
_NUMBERS = (
    r'''\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|'[^'\\]*+(?:\\.[^'\\]*+)*+'|[A-Za-z_$][\w$]*+|[^"'\w$-])*+)'''
    r"(-?\d[\w.+-]*+)"
)

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "true",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
}

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z: a capture
# time is usable only inside these years.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

SECONDS_PER_DAY = 86400

EMPTY = "empty"
MALFORMED = "malformed"
NO_FACES = "no_faces"
OK = "ok"
STATUSES = (EMPTY, MALFORMED, NO_FACES, OK)


def text_of_bytes(value: Column) -> Column:
    """Reinterpret payload bytes as text without validating them."""
    return value.cast("string")


def decoded_text(value: Column) -> Column:
    """UTF-8 decode of payload bytes; invalid sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def is_utf8(text: Column) -> Column:
    return F.is_valid_utf8(text)


def is_empty_text(text: Column) -> Column:
    """No value, white space only, or the bare JSON literal null.

    Almost every payload starts with ``{``; those skip the regular expression.
    """
    return text.isNull() | (
        (F.substring(text, 1, 1) != "{") & text.rlike(r"^\s*(null\s*)?$")
    )


def _wrap(text: Column) -> Column:
    return F.concat(F.lit('{"m":['), text, F.lit('],"_end":1}'))


def parse_wrapped(text: Column, utf8_ok: Column) -> Column:
    """Parse the payload once; null when the bytes are not UTF-8."""
    return F.from_json(F.when(utf8_ok, _wrap(text)), _WRAPPED_SCHEMA, JSON_OPTIONS)


def message_of(wrapped: Column) -> Column:
    """The parsed message; null unless the payload was one object."""
    return F.when(F.size(wrapped["m"]) == 1, F.get(wrapped["m"], F.lit(0)))


def _is_rendered_decimal(v: Column) -> Column:
    return F.coalesce(v.contains(".") & v.rlike(r"^-?[0-9.]+(E-?[0-9]+)?$"), F.lit(False))


def has_decimals(wrapped: Column) -> Column:
    """Whether a text of the message may have been a decimal number, which the parser writes its own way."""
    msg = message_of(wrapped)
    in_vids = F.exists(
        msg["captureFaces"], lambda f: F.coalesce(F.exists(f["vids"], _is_rendered_decimal), F.lit(False))
    )
    fields = _is_rendered_decimal(msg["cameraId"]) | _is_rendered_decimal(msg["captureTime"]) | _is_rendered_decimal(msg["orgIds"])
    return fields | F.coalesce(in_vids, F.lit(False))


def has_repeated_faces(text: Column, wrapped: Column) -> Column:
    """Whether a rejected payload names ``captureFaces`` twice; an earlier value may be what was rejected."""
    return wrapped["_corrupt"].isNotNull() & text.rlike("(?s)captureFaces.*captureFaces")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def with_source_digits(text: Column, wrapped: Column) -> Column:
    """Parse again with all numbers as strings, so that ``1.50`` keeps its digits; arrays and objects stay as parsed."""
    first = message_of(wrapped)

    def merged(again: Column) -> Column:
        message = message_of(again)
        fields = [F.when(_looks_nested(first[f]), first[f]).otherwise(message[f]).alias(f) for f in ("cameraId", "captureTime", "orgIds")]
        message = F.struct(*fields, message["captureFaces"].alias("captureFaces"))
        return F.struct(F.array(message).alias("m"), wrapped["_end"].alias("_end"), wrapped["_corrupt"].alias("_corrupt"))

    quoted = F.regexp_replace(text, F.lit(_NUMBERS), F.lit('$1"$2"'))
    return _with(F.from_json(_wrap(quoted), _WRAPPED_SCHEMA, JSON_OPTIONS), merged)


def with_last_values(text: Column) -> Column:
    """Parse again with only the last value of each repeated top-level field."""

    def one_each(members: Column) -> Column:
        entries = F.map_entries(F.when(F.size(members["m"]) == 1, F.get(members["m"], F.lit(0))))

        def last(name: str) -> Column:
            found = F.get(F.reverse(F.filter(entries, lambda e: e["key"] == name)), F.lit(0))["value"]
            return F.concat(F.lit(f'"{name}":'), F.coalesce(F.to_json(found), F.lit("null")))

        fields = [last(name) for name in ("cameraId", "captureTime", "orgIds", "captureFaces")]
        return F.when(entries.isNotNull(), F.concat(F.lit("{"), F.concat_ws(",", *fields), F.lit("}")))

    members = F.from_json(_wrap(text), _MEMBERS_SCHEMA, JSON_OPTIONS)
    return F.from_json(_wrap(_with(members, one_each)), _WRAPPED_SCHEMA, JSON_OPTIONS)


def settled(text: Column, wrapped: Column) -> Column:
    """The first parse, or an exact second one for the rare payloads that the first cannot settle."""
    return (
        F.when(has_repeated_faces(text, wrapped), with_last_values(text))
        .when(has_decimals(wrapped), with_source_digits(text, wrapped))
        .otherwise(wrapped)
    )


def parse_shapes(text: Column, utf8_ok: Column) -> Column:
    """Parse the payload with the four capture fields kept as VARIANT."""
    return F.from_json(F.when(utf8_ok, _wrap(text)), _SHAPE_SCHEMA, JSON_OPTIONS)


def _looks_nested(v: Column) -> Column:
    return F.substring(v, 1, 1).isin("[", "{")


def _is_container(v: Column) -> Column:
    # to_json of a scalar starts with a quote, digit, sign, t/f or n.
    return F.substring(F.to_json(v), 1, 1).isin("[", "{")


def _nested_vids(text: Column, faces: Column) -> Column:
    """True when some face's vids holds an array or object (second, exact parse).

    Vids that only the second parse cannot read hold an object with a repeated name.
    """
    kinds = message_of(F.from_json(_wrap(text), _FACES_KINDS_SCHEMA, JSON_OPTIONS))["captureFaces"]
    nested = F.zip_with(
        faces, kinds,
        lambda f, k: f["vids"].isNotNull() & (k["vids"].isNull() | F.coalesce(F.exists(k["vids"], _is_container), F.lit(False))),
    )
    return F.exists(nested, lambda n: n)


def payload_status(text: Column, utf8_ok: Column, wrapped: Column) -> Column:
    """One of empty, malformed, no_faces, ok (see the module docstring)."""
    message = message_of(wrapped)
    faces = message["captureFaces"]
    # Cheap screen on the parsed text; only the rare payloads whose vids text
    # starts with a bracket are parsed again to tell strings from containers.
    suspicious = F.exists(
        faces, lambda f: F.coalesce(F.exists(f["vids"], _looks_nested), F.lit(False))
    )
    # If that second parse fails, a container inside vids is itself malformed.
    bad_vids = F.when(suspicious, F.coalesce(_nested_vids(text, faces), F.lit(True))).otherwise(F.lit(False))
    return (
        F.when(is_empty_text(text), F.lit(EMPTY))
        .when(~utf8_ok, F.lit(MALFORMED))
        .when(
            wrapped.isNull()
            | wrapped["_corrupt"].isNotNull()
            | wrapped["_end"].isNull()
            | message.isNull(),
            F.lit(MALFORMED),
        )
        .when(F.coalesce(bad_vids, F.lit(False)), F.lit(MALFORMED))
        .when(faces.isNull(), F.lit(NO_FACES))
        .otherwise(F.lit(OK))
    )


def vid_text(v: Column) -> Column:
    """A vids element as text: strings as is, other scalars as JSON, null as 'null'."""
    return F.coalesce(v, F.lit("null"))


def face_vid_texts(faces: Column) -> Column:
    """ARRAY<ARRAY<STRING>>: per face its vid texts; null for a null face or vids."""
    return F.transform(faces, lambda f: F.transform(f["vids"], vid_text))


def camera_text(msg: Column) -> Column:
    return F.coalesce(msg["cameraId"], F.lit(""))


def orgs_text(msg: Column) -> Column:
    return F.coalesce(msg["orgIds"], F.lit(""))


def time_text(msg: Column) -> Column:
    return F.coalesce(msg["captureTime"], F.lit("0"))


def usable_seconds(capture_time: Column) -> Column:
    """Epoch seconds of a usable capture time, else null.

    Usable means an optional sign and ASCII digits only, inside years 1..9999.
    """
    parsed = F.when(capture_time.rlike(r"^[+-]?[0-9]+\z"), capture_time.try_cast("bigint"))
    return F.when(parsed.between(F.lit(MIN_EPOCH_SECONDS), F.lit(MAX_EPOCH_SECONDS)), parsed)


def instant(seconds: Column) -> Column:
    """UTC instant (TIMESTAMP) of epoch seconds."""
    return F.timestamp_seconds(seconds)


def utc_days(seconds: Column) -> Column:
    return ((seconds - F.pmod(seconds, F.lit(SECONDS_PER_DAY))) / SECONDS_PER_DAY).cast("int")


def utc_date(seconds: Column) -> Column:
    """Calendar date in UTC; pure arithmetic, independent of the session zone."""
    return F.date_from_unix_date(utc_days(seconds))


def utc_wall_clock(seconds: Column) -> Column:
    """TIMESTAMP_NTZ wall clock in UTC of epoch seconds."""
    midnight = utc_date(seconds).cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.pmod(seconds, F.lit(SECONDS_PER_DAY)), midnight)


def zone_date(seconds: Column, zone: str) -> Column:
    """Calendar date of epoch seconds on the wall clock of ``zone``."""
    if zone.upper() in ("UTC", "Z", "GMT", "+00:00"):
        return utc_date(seconds)
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(seconds))
    return local.cast("date")


def month_day(date: Column) -> Column:
    """Zero-padded MMdd of a date; the year is dropped on purpose."""
    return F.date_format(date, "MMdd")


def hour_start(seconds: Column) -> Column:
    """UTC instant of the start of the hour holding ``seconds``."""
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def json_kind(v: Column) -> Column:
    """JSON kind of a VARIANT field: absent, null, string, number, boolean, array, object."""
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit("absent"))
        .when(t == "VOID", F.lit("null"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lit("number"))
    )
