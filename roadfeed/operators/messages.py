"""Topic messages to typed records, and quality checks on the raw messages.

Values are decoded with Spark's lenient JSON reader and a fixed schema: a
field of the wrong kind becomes null, and an unreadable value becomes a row
of nulls that is kept, never dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadfeed import schemas
from roadfeed.functions import json as J
from roadfeed.operators.stages import evaluate_once
from roadfeed.session import parse_once

MESSAGE_KEY_COLUMNS = ["partition", "offset"]


def merge_messages(*frames: DataFrame) -> DataFrame:
    """Messages of several producers or record kinds as one stream, repeats kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def route_by_topic(messages: DataFrame, topic: str) -> DataFrame:
    """Messages of one topic, matched exactly (case matters)."""
    return messages.where(F.col("topic") == F.lit(topic))


def _finite(c: Column) -> Column:
    """Null out NaN and infinities, which no JSON number produces."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def clean_location(loc: Column) -> Column:
    """A location with NaN and infinite coordinates as null."""
    return F.when(loc.isNotNull(), F.struct(_finite(loc["longitude"]).alias("longitude"),
                                            _finite(loc["latitude"]).alias("latitude")))


def parse_once_for(df: DataFrame) -> None:
    """Keep one JSON parse per value in plans built on ``df``'s session."""
    parse_once(df.sparkSession)


def read_records(messages: DataFrame, schema: T.StructType, keep: list[str]) -> tuple[DataFrame, dict[str, Column]]:
    """The ``keep`` columns beside the parsed values, and the record's fields as expressions over them.

    Bad input gives nulls. A value is parsed once, and once more if it was
    flagged, however many fields are then read from it: each step is a column
    of its own.
    """
    parse_once_for(messages)
    parsed = messages.select(*keep, J.lenient_record(J.binary_text("value"), schema, flag_column=True).alias("_rec"))
    parsed = parsed.select("*", J.flagged_values(F.col("_rec"), schema).alias("_values"))
    parsed = parsed.select(*keep, "_rec", J.typed_values(F.col("_values"), schema).alias("_last"))
    fields = J.lenient_fields(F.col("_rec"), F.col("_last"), schema)
    return parsed, {name: clean_location(value) if name == "location" else value for name, value in fields.items()}


def decode_incidents(messages: DataFrame, keep: list[str] = MESSAGE_KEY_COLUMNS) -> DataFrame:
    """Typed 13-field incidents, one row per message, nulls for unreadable values."""
    parsed, fields = read_records(messages, schemas.INCIDENT_SCHEMA, keep)
    return evaluate_once(parsed.select(*keep, *(value.alias(name) for name, value in fields.items())))


def decode_jams(messages: DataFrame, keep: list[str] = MESSAGE_KEY_COLUMNS,
                fractional_speed: bool = False) -> DataFrame:
    """Typed 11-field jams, one row per message.

    By default ``speedKMH`` is a bigint and a fractional speed is null. With
    ``fractional_speed`` it is a double and any JSON number is kept as is.
    """
    schema = schemas.JAM_SCHEMA
    if fractional_speed:
        schema = T.StructType([T.StructField(f.name, T.DoubleType()) if f.name == "speedKMH" else f
                               for f in schema.fields])
    parsed, fields = read_records(messages, schema, keep)
    cols = [(_finite(value) if name == "speedKMH" and fractional_speed else value).alias(name)
            for name, value in fields.items()]
    return evaluate_once(parsed.select(*keep, *cols))


def decode_topic(messages: DataFrame, topic: str, keep: list[str] = MESSAGE_KEY_COLUMNS) -> DataFrame:
    """Route to one record topic and decode it."""
    routed = route_by_topic(messages, topic)
    if topic == schemas.INCIDENT_TOPIC:
        return decode_incidents(routed, keep)
    return decode_jams(routed, keep)


def with_id_probe(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_readable`` (one JSON object under the lenient reader) and
    ``_rid`` (its ``id`` as text) from a single parse of each value."""
    parse_once_for(messages)
    probe = J.lenient_record(J.binary_text(value), T.StructType([T.StructField("id", T.StringType())]),
                             flag_column=True)
    parsed = evaluate_once(messages.withColumn("_probe", probe))
    readable = F.col("_probe").isNotNull() & F.col(f"_probe.{J.CORRUPT_COLUMN}").isNull()
    return parsed.withColumn("_readable", F.coalesce(readable, F.lit(False))) \
        .withColumn("_rid", F.when(F.col("_readable"), F.col("_probe.id"))).drop("_probe")


def with_failure_reason(messages: DataFrame) -> DataFrame:
    """Add ``reason``: why a record message cannot be fully decoded, or null.

    ``no_value`` for a null or empty value, ``not_object`` when it is not one
    JSON object under the lenient reader, ``bad_field`` when the last value
    of a known field is neither null nor of the right kind. Each value is parsed once with
    its topic's schema. Only when that parse is flagged and left every field
    null (an unreadable value, or an object whose only known fields are all
    bad) does a second, one-field parse decide whether it was an object.
    """
    parse_once_for(messages)
    text = J.binary_text("value")
    topic = F.col("topic")
    parsed = messages.select(
        *messages.columns,
        F.when(topic == schemas.INCIDENT_TOPIC,
               J.lenient_record(text, schemas.INCIDENT_SCHEMA, flag_column=True)).alias("_inc"),
        F.when(topic == schemas.JAM_TOPIC,
               J.lenient_record(text, schemas.JAM_SCHEMA, flag_column=True)).alias("_jam"))
    parsed = evaluate_once(parsed)

    def all_null(rec: str, schema: T.StructType) -> Column:
        return F.col(rec).isNull() | F.greatest(
            *[F.col(f"{rec}.{f.name}").isNotNull() for f in schema.fields], F.lit(False)).eqNullSafe(False)

    def flagged(rec: str) -> Column:
        return F.col(f"{rec}.{J.CORRUPT_COLUMN}").isNotNull()

    is_inc = topic == schemas.INCIDENT_TOPIC
    corrupt = F.when(is_inc, flagged("_inc")).otherwise(flagged("_jam"))
    empty = F.when(is_inc, all_null("_inc", schemas.INCIDENT_SCHEMA)).otherwise(
        all_null("_jam", schemas.JAM_SCHEMA))
    unsure = F.when(is_inc, F.col("_inc").isNull()).otherwise(F.col("_jam").isNull()) | (corrupt & empty)
    readable = F.when(unsure, J.readable_object(text)).otherwise(F.lit(True))
    loc = F.col("_inc.location")
    non_finite = F.isnan(loc["longitude"]) | F.isnan(loc["latitude"]) | \
        (F.abs(loc["longitude"]) == float("inf")) | (F.abs(loc["latitude"]) == float("inf"))
    misfit = F.when(is_inc, J.has_misfit(text, corrupt, schemas.INCIDENT_SCHEMA)).otherwise(
        J.has_misfit(text, corrupt, schemas.JAM_SCHEMA))
    no_value = F.col("value").isNull() | (F.octet_length("value") == 0)
    reason = (F.when(no_value, F.lit("no_value"))
              .when(~readable, F.lit("not_object"))
              .when(corrupt & misfit | F.coalesce(is_inc & non_finite, F.lit(False)), F.lit("bad_field")))
    return parsed.withColumn("reason", reason).drop("_inc", "_jam")
