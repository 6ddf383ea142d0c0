"""Compact JSON text assembled column by column.

Spark's ``to_json`` writes decimals in scientific form (``1E-8``); messages
here need plain decimals with every stored digit, so objects are assembled from
typed pieces.  String values are escaped by ``to_json`` itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_string(col: Column) -> Column:
    """JSON string literal of a text column (escaped), or ``null``."""
    wrapped = F.to_json(F.struct(col.alias("v")))
    # wrapped is {"v":"..."}: the literal starts after the 5-character prefix
    # and stops before the closing brace.
    literal = wrapped.substr(F.lit(6), F.length(wrapped) - F.lit(6))
    return F.when(col.isNull(), F.lit("null")).otherwise(literal)


def json_decimal(col: Column) -> Column:
    """JSON number in plain notation keeping the column's scale, or ``null``."""
    return F.coalesce(col.cast("string"), F.lit("null"))


def json_integer(col: Column) -> Column:
    return F.coalesce(col.cast("bigint").cast("string"), F.lit("null"))


def json_bool(col: Column) -> Column:
    return F.when(col.isNull(), F.lit("null")).when(col, F.lit("true")).otherwise(F.lit("false"))


def json_object(*pairs: tuple[str, Column]) -> Column:
    """Compact JSON object from (key, already-encoded JSON value) pairs."""
    parts: list[Column] = [F.lit("{")]
    for i, (key, value) in enumerate(pairs):
        parts.append(F.lit(("," if i else "") + '"' + key + '":'))
        parts.append(value)
    parts.append(F.lit("}"))
    return F.concat(*parts)
