"""Per-record conversions between raw JSON payloads and typed log columns.

Everything is a Spark column expression, so decoding runs inside the JVM
over whole partitions and never calls Python per record.  Payloads are
parsed once into Spark's ``VARIANT`` type, which keeps JSON types exact
(string versus number versus boolean) and rejects duplicate keys.

Acceptance rules for one payload:

* it must be a JSON object without repeated keys, otherwise reason ``json``;
* text fields (run title, run file, categories) take a string, number or
  boolean; a non-string becomes its JSON text;
* ``run_sec`` takes a number or a string in plain decimal form, truncated
  toward zero, and must fit an int;
* ``_datetime`` and ``stored_time`` take exactly ``yyyy-MM-dd HH:mm:ss`` on a
  real calendar date, ``@timestamp`` exactly ``yyyy-MM-dd HH:mm:ss.SSS``;
* a missing key or a JSON null leaves the field null;
* the first malformed declared field, in :data:`schema.VALIDATION_ORDER`,
  names the reason.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens import schema as S
from runlens.functions.columns import bound, with_computed

_SECONDS_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_MILLIS_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"
_DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
# Stands behind each payload while it is parsed.  No payload can hold it, as it is new in every process.
_END = uuid.uuid4().hex
# Valid JSON text whose first non-blank character is a brace is an object.
_JSON_OBJECT_TEXT = r"^[ \t\r\n]*\{"

# Payload key -> column name, and the type family each key accepts.
_KEY_TO_COLUMN = {key: name for name, key, _ in S.DECLARED_FIELDS}
_TEXT_KEYS = {"run_title", "run_file", "large_category", "medium_category"}
_SECONDS_KEYS = {"_datetime", "stored_time"}


def parse_payload(value: Column) -> Column:
    """Parse JSON text to a variant array of the value and an end mark.

    Null for invalid JSON or repeated keys.  The parser stops behind the first
    value, so whatever follows the value in the text keeps the mark from being
    the second element; ``is_whole`` checks that.
    """
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit(f',"{_END}"]')))


def is_whole(parsed: Column) -> Column:
    """Whether ``parse_payload`` found one JSON value and nothing else in the text."""
    return F.coalesce(F.try_variant_get(parsed, "$[1]", "string") == _END, F.lit(False))


def _field_columns(i: int) -> tuple[str, str, str]:
    return f"__item{i}", f"__kind{i}", f"__text{i}"



def _validated(kind: Column, text: Column, key: str) -> tuple[Column, Column]:
    """(well formed, typed value) of one present payload key."""
    if key in _TEXT_KEYS:
        return ~(kind.startswith("OBJECT") | kind.startswith("ARRAY")), text
    if key in _SECONDS_KEYS:
        return _date_value(kind, text, _SECONDS_TEXT)
    if key == "@timestamp":
        return _date_value(kind, text, _MILLIS_TEXT)
    val = coerce_int(kind, text)
    return val.isNotNull(), val


def fits(kind: Column, text: Column, key: str) -> Column:
    """Whether a JSON value of this type and text is well formed for a declared payload key."""
    return F.coalesce(_validated(kind, text, key)[0], F.lit(False))


def _date_value(kind: Column, text: Column, pattern: str) -> tuple[Column, Column]:
    """A date string of exactly the declared shape, read as UTC.

    Once the shape is checked, Spark's native string-to-timestamp cast reads
    it like the declared format, and returns null for impossible dates such
    as 30 February or hour 24.
    """
    shaped = (kind == F.lit("STRING")) & text.rlike(pattern)
    parsed = F.when(shaped, text.try_cast("timestamp"))
    return parsed.isNotNull(), parsed


def coerce_int(kind: Column, text: Column) -> Column:
    """Integer value of a JSON number or plain-decimal string, truncated toward zero.

    Null when the value is not such a number or does not fit an int.  The
    integer part is cut from the text rather than rounded through a double,
    so ``"12.9999999999999999"`` stays 12.
    """
    is_number = kind.rlike(_NUMBER_TYPE)
    is_decimal_text = text.rlike(_DECIMAL_TEXT)
    whole = F.regexp_extract(text, r"^(-?[0-9]+)", 1)
    from_text = F.when(
        (is_number | (kind == F.lit("STRING"))) & is_decimal_text,
        whole.try_cast("int"),
    )
    # Numbers the parser prints in exponent form, such as 1.0E3.
    from_exponent = F.when(is_number & ~is_decimal_text, text.try_cast("double").try_cast("int"))
    return F.coalesce(from_text, from_exponent)


def with_decoded(df: DataFrame, value: str = "value") -> DataFrame:
    """Adds the declared columns, ``dropped_fields`` and ``reject_reason`` decoded from ``value``.

    A malformed field is null and its payload key is in ``dropped_fields``.
    ``reject_reason`` is ``json`` for a text that is no JSON object, else the
    first of these keys, and null for an accepted payload.  The payload is parsed once, in its own
    projection; the type and text of each declared key are then read from
    the parsed value, and a last projection validates and types them.
    """
    keep = df.columns
    parsed = df.withColumn("__variant", parse_payload(F.col(value)))
    looked_up = []
    for i, key in enumerate(S.VALIDATION_ORDER):
        _, kind_name, text_name = _field_columns(i)
        path = f'$[0]["{key}"]'
        looked_up.append(F.schema_of_variant(F.try_variant_get("__variant", path, "variant")).alias(kind_name))
        looked_up.append(F.try_variant_get("__variant", path, "string").alias(text_name))
    is_object = F.coalesce(F.col(value).rlike(_JSON_OBJECT_TEXT), F.lit(False)) & is_whole(F.col("__variant"))
    described = parsed.select(*keep, is_object.alias("__object"), *looked_up)
    typed: dict[str, Column] = {}
    malformed = []
    for i, key in enumerate(S.VALIDATION_ORDER):
        _, kind_name, text_name = _field_columns(i)
        kind, text = F.col(kind_name), F.col(text_name)
        present = kind.isNotNull() & (kind != F.lit("VOID"))
        ok, val = _validated(kind, text, key)
        well_formed = F.coalesce(ok, F.lit(False))
        typed[_KEY_TO_COLUMN[key]] = F.when(present & well_formed, val)
        malformed.append(F.when(F.col("__object") & present & ~well_formed, F.lit(key)))
    # Computed once: a later filter such as ``reject_reason IS NULL`` must not
    # carry a copy of the whole decoding down to the scan.
    result = {name: typed[name].cast(dtype) for name, _, dtype in S.DECLARED_FIELDS}
    result["dropped_fields"] = F.array_compact(F.array(*malformed))
    result["reject_reason"] = F.when(~F.col("__object"), F.lit("json")).otherwise(F.coalesce(*malformed))
    return with_computed(described, result).select(*keep, *result)


def stamp_stored_time(stored_time: Column, clock: Column) -> Column:
    """The record's own save time, else the clock truncated to the second.

    Truncation keeps saved times on whole seconds, so inclusive ranges ending
    at ``:59`` never miss a fraction of a second.
    """
    return F.coalesce(stored_time, F.date_trunc("second", clock))


def encode_doc(df: DataFrame) -> Column:
    """JSON document of the non-null declared fields under their payload keys.

    Dates are written in the declared text formats (UTC), ``run_sec`` as a
    JSON integer, all other fields as JSON strings with the exact text.
    """
    parts = []
    for name, key, _ in S.DECLARED_FIELDS:
        c = F.col(name)
        if name in ("run_time", "stored_time"):
            c = F.date_format(c, S.SECONDS_FORMAT)
        elif name == "collected_time":
            c = F.date_format(c, S.MILLIS_FORMAT)
        parts.append(c.alias(key))
    return F.to_json(F.struct(*parts), {"ignoreNullFields": "true"})


def client_ip_from_doc(source_doc: Column) -> Column:
    """The top-level ``client_ip`` of a stored JSON document.

    Strings are kept exactly, numbers become their JSON text; null when the
    key is missing or null, or the document is not a JSON object.
    """
    return bound(
        parse_payload(source_doc),
        lambda parsed: F.when(is_whole(parsed), F.try_variant_get(parsed, "$[0].client_ip", "string")),
    )


def normalised_address(ip: Column) -> Column:
    """A client address trimmed, lower-cased, without leading zeros in IPv4 parts.

    ``' 192.168.000.001'`` becomes ``'192.168.0.1'``; other text is only
    trimmed and lower-cased.
    """
    text = F.lower(F.trim(ip))
    ipv4 = text.rlike(r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$")
    return F.when(ipv4, F.regexp_replace(text, r"(^|\.)0+([0-9])", "$1$2")).otherwise(text)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in the (UTC) session time zone."""
    return F.to_date(ts)
