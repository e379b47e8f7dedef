"""JSON expressions.

Two readers are used on purpose:

* Feed snapshot bodies are read strictly as one JSON object with
  ``try_parse_json`` into a ``variant``; fields keep their JSON kind, so a
  typed read can insist on a JSON integer for a bigint and a JSON number for
  a double, and a message can carry a field's value unchanged.
* Topic messages are read with ``from_json`` and a fixed schema, Spark's
  lenient reader: single quotes and text after the first object are
  accepted, and a field of the wrong kind becomes null.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A string appended after the body inside a JSON array; a body is exactly
# one JSON value when the wrapped text parses to a two-element array that
# ends with this string.
_END_MARK = "~roadfeed-end~"

CORRUPT_COLUMN = "_corrupt_record"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_json_object(text: Column | str) -> Column:
    """Parse text that must be exactly one JSON object into a variant.

    Surrounding white space is allowed; anything else after the object, a
    JSON array or scalar, or text that is not JSON gives null.
    """
    text = _col(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_MARK}"]')))
    whole = (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END_MARK)) & \
        F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    is_object = text.rlike(r"^[ \t\n\r]*\{")
    return F.when(whole & is_object, F.variant_get(wrapped, "$[0]", "variant"))


def object_fields(v: Column | str, names: list[str]) -> Column:
    """A struct of the named fields of a variant object, each as a variant.

    Null when the value is not a JSON object. An absent field is a SQL null;
    a JSON null stays a variant null, see :func:`is_json_null`.
    """
    ddl = ", ".join(f"`{n}` variant" for n in names)
    return F.try_variant_get(_col(v), "$", f"struct<{ddl}>")


def is_json_null(v: Column) -> Column:
    """True when a variant is absent or holds JSON null."""
    return v.isNull() | F.is_variant_null(v)


def variant_array(v: Column) -> Column:
    """The elements of a variant JSON array, null for any other value."""
    return F.try_variant_get(v, "$", "array<variant>")


def typed_long(v: Column) -> Column:
    """A JSON integer within 64 bits as bigint, else null (12.5, 12.0, "12")."""
    return F.when(F.schema_of_variant(v) == "BIGINT", F.variant_get(v, "$", "bigint"))


def typed_double(v: Column) -> Column:
    """Any JSON number as double; strings, booleans and others give null."""
    kind = F.schema_of_variant(v)
    numeric = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return F.when(numeric, F.variant_get(v, "$", "double"))


def typed_string(v: Column) -> Column:
    """A JSON string as is, the compact JSON text of any other non-null value
    (a non-integer number keeps its fractional part, see :func:`json_text`)."""
    return (F.when(is_json_null(v), F.lit(None).cast("string"))
            .when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))
            .otherwise(json_text(v)))


def typed(v: Column, data_type: T.DataType) -> Column:
    """Read a variant field as the record type, following the rules above."""
    if isinstance(data_type, T.LongType):
        return typed_long(v)
    if isinstance(data_type, T.DoubleType):
        return typed_double(v)
    if isinstance(data_type, T.StringType):
        return typed_string(v)
    raise TypeError(f"no typed JSON read for {data_type}")


def json_text(v: Column) -> Column:
    """A variant value written back as JSON text, absent or null as ``null``.

    The variant keeps ``12.0`` as the decimal 12 while a JSON integer within
    64 bits is a BIGINT; a decimal of scale 0 inside the 64-bit range
    therefore came from a literal with a fraction, and is written with
    ``.0`` so it stays a non-integer for any reader that insists on
    integers. Integers beyond 64 bits are decimals too and stay as written.
    """
    kind = F.schema_of_variant(v)
    # Doubles always print with a point or an exponent; only a scale-0
    # decimal can lose its fraction.
    lost_fraction = kind.like("DECIMAL(%,0)") & F.try_variant_get(v, "$", "bigint").isNotNull()
    return (F.when(is_json_null(v), F.lit("null"))
            .when(lost_fraction, F.concat(F.to_json(v), F.lit(".0")))
            .otherwise(F.to_json(v)))


def json_object_text(fields: list[tuple[str, Column]]) -> Column:
    """A JSON object, in the given key order, from ``(name, json text)`` pairs."""
    parts = []
    for i, (name, text) in enumerate(fields):
        parts.append(F.lit(("{" if i == 0 else ",") + json.dumps(name) + ":"))
        parts.append(text)
    parts.append(F.lit("}"))
    return F.concat(*parts)


def to_json_keep_nulls(c: Column) -> Column:
    """Serialise a struct to JSON, writing null fields as JSON null."""
    return F.to_json(c, {"ignoreNullFields": "false"})


def lenient_record(text: Column | str, schema: T.StructType,
                   flag_column: bool = False) -> Column:
    """``from_json`` with Spark's lenient reading of one JSON object.

    With ``flag_column`` the result also carries ``_corrupt_record``, filled
    when the text could not be read whole or a field had the wrong kind.
    """
    if flag_column:
        schema = T.StructType(list(schema.fields) + [T.StructField(CORRUPT_COLUMN, T.StringType())])
        return F.from_json(_col(text), schema, {"columnNameOfCorruptRecord": CORRUPT_COLUMN})
    return F.from_json(_col(text), schema)


def _last_values(text: Column, flagged: Column, names: list[str]) -> Column:
    """The last value of each named field as a variant, read leniently; null unless ``flagged``."""
    schema = T.StructType([T.StructField(n, T.VariantType()) for n in names])
    return F.when(flagged, F.from_json(text, schema))


def _checked(schema: T.StructType) -> list[str]:
    """Fields that not every value fits."""
    return [f.name for f in schema.fields if not isinstance(f.dataType, T.StringType)]


def flagged_values(rec: Column, schema: T.StructType) -> Column:
    """The last value of each field as a variant, for the records that :func:`lenient_record` flagged, else null."""
    names = [T.StructField(n, T.VariantType()) for n in _checked(schema)]
    return F.from_json(rec[CORRUPT_COLUMN], T.StructType(names))


def typed_values(last: Column, schema: T.StructType) -> Column:
    """The variants of :func:`flagged_values` in the types of the record, null for a record that was not flagged."""

    def read(value: Column, dtype: T.DataType) -> Column:
        if not isinstance(dtype, T.StructType):
            return typed(value, dtype)
        inner = object_fields(value, dtype.fieldNames())
        return F.when(inner.isNotNull(), F.struct(*(read(inner[f.name], f.dataType).alias(f.name) for f in dtype.fields)))

    return F.when(last.isNotNull(), F.struct(*(read(last[n], schema[n].dataType).alias(n) for n in _checked(schema))))


def lenient_fields(rec: Column, last: Column, schema: T.StructType) -> dict[str, Column]:
    """The fields of ``rec``, a flagged :func:`lenient_record`, where a repeated name has its last value.

    The lenient reader passes over a value of the wrong kind and so keeps an
    earlier one. It flags such a record, and only flagged records are read
    again, for the last value of each field: ``last``, from :func:`typed_values`.
    """
    return {f.name: F.when(last.isNull(), rec[f.name]).otherwise(last[f.name])
            if f.name in _checked(schema) else rec[f.name] for f in schema.fields}


def has_misfit(text: Column | str, flagged: Column, schema: T.StructType) -> Column:
    """True when the last value of some field is neither null nor of the field's kind, in a ``flagged`` record."""
    last = _last_values(_col(text), flagged, _checked(schema))

    def misfit(value: Column, dtype: T.DataType) -> Column:
        if isinstance(dtype, T.StructType):
            inner = object_fields(value, dtype.fieldNames())
            found = inner.isNull()
            for f in dtype.fields:
                found = found | misfit(inner[f.name], f.dataType)
        else:
            found = typed(value, dtype).isNull()
        return ~is_json_null(value) & found

    found = F.lit(False)
    for name in _checked(schema):
        found = found | misfit(last[name], schema[name].dataType)
    return F.coalesce(last.isNotNull() & found, F.lit(False))


def readable_object(text: Column | str) -> Column:
    """True when text is one JSON object under the lenient reader."""
    probe = lenient_record(text, T.StructType([T.StructField("_probe", T.StringType())]),
                           flag_column=True)
    return probe.isNotNull() & probe[CORRUPT_COLUMN].isNull()


def binary_text(c: Column | str) -> Column:
    """Message bytes as UTF-8 text."""
    return _col(c).cast("string")
