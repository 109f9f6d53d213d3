"""Click events carried as JSON text in the message log.

A message is a valid click event when its value is a JSON object whose ``uid`` is a non-empty
JSON string and whose ``click_count`` is a JSON number or a string holding a base-10 integer;
numbers are truncated toward zero. ``event_time`` is epoch milliseconds given as digits text or
as a JSON number; ``os_type`` is kept only when it is a JSON string.

The declared schema reads each field as ``variant`` so the JSON type of the value survives
parsing: ``3`` and ``"3"`` parse alike, but a uid written as a number must be rejected.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.rows import emit_where
from .numbers import strict_long
from .text import _col

CLICK_EVENT_SCHEMA = "uid: variant, event_time: variant, os_type: variant, click_count: variant"
CLICK_TOPIC = "user_events"

_NUMERIC = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
# Epoch milliseconds of 0001-01-01 and 9999-12-31 23:59:59.999: the range a timestamp can hold.
_MIN_MS, _MAX_MS = -62135596800000, 253402300799999


def _whole_number(v: Column, t: Column, digits_pattern: str) -> Column:
    """A JSON number truncated toward zero, or a string of digits, as ``bigint``; else null.
    ``t`` is the value's JSON type name."""
    as_number = F.try_variant_get(v, "$", "bigint")
    as_text = strict_long(F.try_variant_get(v, "$", "string"), digits_pattern)
    return F.when(t.rlike(_NUMERIC), as_number).when(t == "STRING", as_text)


def reject_reason(value, uid, click_count) -> Column:
    """Why a message is not a valid click event; null when it is valid."""
    value, uid, click_count = _col(value), _col(uid), _col(click_count)
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(uid.isNull() | (uid == ""), F.lit("missing_uid"))
        .when(click_count.isNull(), F.lit("bad_click_count"))
    )


def parse_click_messages(messages: DataFrame) -> DataFrame:
    """Add typed click fields and a ``reason`` column to message rows.

    Adds ``uid``, ``click_count`` (bigint), ``event_ms`` (bigint), ``event_time`` (timestamp)
    and ``os_type``; rows with a null ``reason`` are valid events. The value is parsed once per
    row and each field's JSON type is read once: the steps are separate projections, which the
    optimizer keeps apart because each later step uses a parsed field more than once.
    """
    keep = messages.columns
    fields = ("uid", "click_count", "event_time", "os_type")
    # The value is read as the first element of an array whose last one holds a mark that no message
    # knows. Text after the object, a second object or a value that closes the array itself leaves
    # an array without the mark in second place.
    mark = uuid.uuid4().hex
    listed = F.from_json(F.concat(F.lit("["), "value", F.lit(f',{{"_end":"{mark}"}}]')),
                         f"array<struct<{CLICK_EVENT_SCHEMA}, _end: string>>", {"allowSingleQuotes": "false"})
    alone = (F.size("_a") == 2) & (F.get("_a", F.lit(1))["_end"] == mark)
    parsed = messages.withColumn("_a", listed).withColumn("_j", F.when(alone, F.get("_a", F.lit(0)))).drop("_a")
    typed = parsed.select(*keep, *[F.col(f"_j.{f}").alias(f"_v_{f}") for f in fields],
                          *[F.schema_of_variant(F.col(f"_j.{f}")).alias(f"_t_{f}") for f in fields])
    values = typed.select(
        *keep,
        F.when(F.col("_t_uid") == "STRING", F.try_variant_get("_v_uid", "$", "string")).alias("uid"),
        _whole_number(F.col("_v_click_count"), F.col("_t_click_count"), r"^-?[0-9]+\z").alias("click_count"),
        _whole_number(F.col("_v_event_time"), F.col("_t_event_time"), r"^[0-9]+\z").alias("_ms"),
        F.when(F.col("_t_os_type") == "STRING", F.try_variant_get("_v_os_type", "$", "string")).alias("os_type"),
    )
    in_range = F.col("_ms").between(_MIN_MS, _MAX_MS)
    return values.select(
        *keep, "uid", "click_count",
        F.when(in_range, F.col("_ms")).alias("event_ms"),
        F.when(in_range, F.timestamp_millis("_ms")).alias("event_time"),
        "os_type",
        reject_reason("value", "uid", "click_count").alias("reason"),
    )


def valid_click_events(parsed: DataFrame) -> DataFrame:
    """The valid rows of :func:`parse_click_messages`, without ``reason`` and the raw ``value``.

    Rows are emitted by a generator (zero or one row per message) rather than kept by a filter.
    A filter on parsed fields would be moved by the optimizer below the parsing projection and
    below deduplication, re-parsing every message inside the filter; a generator's output
    cannot be moved, so each message is parsed once.
    """
    fields = [c for c in parsed.columns if c not in ("reason", "value")]
    return emit_where(parsed, F.col("reason").isNull(), fields)


def rejected_click_messages(parsed: DataFrame, columns=("partition", "offset", "ts", "value", "reason")) -> DataFrame:
    """The invalid rows of :func:`parse_click_messages` with ``columns``, emitted by a generator
    for the same reason as :func:`valid_click_events`."""
    return emit_where(parsed, F.col("reason").isNotNull(), columns)
