"""Typed access to members of JSON records held as VARIANT.

A member can be absent, JSON null, or a value of some JSON type; the loaders treat
each case differently (a default fills an absent member only), so every accessor
here keeps them apart. Records stay VARIANT until they are mapped to table columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGRAL = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def member(record: Column, name: str) -> Column:
    """The member as VARIANT: SQL NULL when absent, a variant null when JSON null."""
    return F.try_variant_get(record, f"$.{name}", "variant")


def is_absent(record: Column, name: str) -> Column:
    return member(record, name).isNull()


def is_json_null(record: Column, name: str) -> Column:
    """True when the member is present and JSON null; NULL when absent."""
    return F.is_variant_null(member(record, name))


def json_type(record: Column, name: str) -> Column:
    """Type of the member as Spark names it (``BIGINT``, ``STRING``, ``BOOLEAN``, ``VOID`` ...)."""
    return F.schema_of_variant(member(record, name))


def is_integer(record: Column, name: str) -> Column:
    """Present and a JSON integer that fits 64 bits (text such as ``"12"`` is not)."""
    return F.coalesce(json_type(record, name).isin(*_INTEGRAL), F.lit(False))


def is_string(record: Column, name: str) -> Column:
    return F.coalesce(json_type(record, name) == "STRING", F.lit(False))


def is_boolean(record: Column, name: str) -> Column:
    return F.coalesce(json_type(record, name) == "BOOLEAN", F.lit(False))


def as_integer(record: Column, name: str) -> Column:
    """The member as BIGINT when it is a JSON integer, else NULL."""
    return F.when(is_integer(record, name), F.try_variant_get(record, f"$.{name}", "bigint"))


def as_string(record: Column, name: str) -> Column:
    """The member as text when it is a JSON string, else NULL."""
    return F.when(is_string(record, name), F.try_variant_get(record, f"$.{name}", "string"))


def as_boolean(record: Column, name: str) -> Column:
    return F.when(is_boolean(record, name), F.try_variant_get(record, f"$.{name}", "boolean"))


def type_ok(record: Column, name: str, kind: str) -> Column:
    """True when the member is absent, JSON null or of the expected kind."""
    check = {"integer": is_integer, "int32": is_integer, "string": is_string, "boolean": is_boolean}[kind]
    return is_absent(record, name) | F.coalesce(is_json_null(record, name), F.lit(False)) | check(record, name)


def typed_value(record: Column, name: str, kind: str) -> Column:
    """The member converted to the column type of ``kind`` (NULL when absent or JSON null)."""
    getter = {"integer": as_integer, "int32": as_int32, "string": as_string, "boolean": as_boolean}[kind]
    return getter(record, name)


def as_int32(record: Column, name: str) -> Column:
    """The member as INT when it is a JSON integer in the 32-bit range, else NULL."""
    return F.when(is_integer(record, name), F.try_variant_get(record, f"$.{name}", "int"))


def with_default(record: Column, name: str, kind: str, default) -> Column:
    """Mapped value: ``default`` when the member is absent, NULL when JSON null."""
    value = typed_value(record, name, kind)
    if default is None:
        return value
    return F.when(is_absent(record, name), F.lit(default)).otherwise(value)
