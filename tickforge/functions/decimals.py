"""Decimal helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def widen(col: Column, precision: int = 38, scale: int = 8) -> Column:
    """The column as decimal(``precision``, ``scale``) without a cast.

    Stored values may carry more integer digits than their declared type (a
    bar volume above 10^10 in a decimal(18,8) column); a cast checks the
    declared precision and turns such values into null, while decimal
    addition works on the actual value.  The addend is kept narrow enough that
    the sum needs no scale reduction, and the exact sum is then cast.
    """
    addend = F.lit(0).cast(f"decimal({precision - 10},{scale})")
    return (col + addend).cast(f"decimal({precision},{scale})")
