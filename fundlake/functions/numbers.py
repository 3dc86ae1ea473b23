"""Brazilian-format numbers: dot thousands, decimal comma."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlake.functions.identifiers import trim_space

# Shape a cleaned number must have before it is cast; it keeps '1d' or
# '0x10' from being read as numbers.
_DECIMAL_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def br_number(col: Column, thousands: str = ".", decimal: str = ",") -> Column:
    """Every thousands mark removed, the decimal mark made a point, then parsed.

    So '1.234,56' is 1234.56 and '98.50' is 9850.  Empty or malformed text is NULL.
    """
    text = trim_space(col)
    text = F.regexp_replace(text, "[" + thousands + "]", "")
    text = F.regexp_replace(text, "[" + decimal + "]", ".")
    return F.when(text.rlike(_DECIMAL_SHAPE), text.try_cast("double"))


def br_integer(col: Column) -> Column:
    """A Brazilian-format number truncated toward zero."""
    return br_number(col).try_cast("bigint")


def br_percentage(col: Column) -> Column:
    """A percentage: divided by 100 only when its absolute value exceeds 1."""
    n = br_number(col)
    return F.when(F.abs(n) > 1, n / F.lit(100.0)).otherwise(n)
