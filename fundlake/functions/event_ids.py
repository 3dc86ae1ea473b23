"""Stable distribution event ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_g12(amount: Column) -> Column:
    """An amount printed like C's ``%.12g``: 12 significant digits, trailing zeros dropped.

    Java's ``%g`` keeps the trailing zeros (``0.750000000000``), so they are
    removed from the mantissa, and then a bare decimal point.
    """
    raw = F.format_string("%.12g", amount)
    no_zeros = F.regexp_replace(raw, r"(\.[0-9]*?)0+(e|\z)", "$1$2")
    return F.regexp_replace(no_zeros, r"\.(e|\z)", "$1")


def distribution_event_id(
    ticker: Column, ex_date: Column, payment_date: Column, kind: Column, amount: Column, source: Column
) -> Column:
    """``ticker:ex_date:payment_date:kind:amount:source`` with ISO dates.

    A missing payment date is written as '' and a missing source as 'unknown'.
    """
    return F.concat_ws(
        ":",
        ticker,
        F.date_format(ex_date, "yyyy-MM-dd"),
        F.coalesce(F.date_format(payment_date, "yyyy-MM-dd"), F.lit("")),
        kind,
        format_g12(amount),
        F.coalesce(source, F.lit("unknown")),
    )
