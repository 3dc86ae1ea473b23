"""Mixed-format date texts and UTC days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlake.functions.identifiers import trim_space

_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_BR_DAY = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
_BR_MONTH = r"^[0-9]{2}/[0-9]{4}\z"
_ISO_MONTH = r"^[0-9]{4}-[0-9]{2}\z"
_RFC3339 = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([Zz]|[+-][0-9]{2}:[0-9]{2})\z"


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_day_of_epoch(seconds: Column) -> Column:
    """The UTC calendar day of epoch seconds."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def _day(text: Column, pattern: str, fmt: str) -> Column:
    return F.when(text.rlike(pattern), F.try_to_date(text, fmt))


def parse_vendor_date(col: Column) -> Column:
    """A vendor date: yyyy-MM-dd, dd/MM/yyyy, or an RFC 3339 instant reduced to its UTC day."""
    text = trim_space(col)
    instant = F.when(text.rlike(_RFC3339), F.try_to_timestamp(F.upper(text)))
    return F.coalesce(
        _day(text, _ISO_DAY, "yyyy-MM-dd"),
        _day(text, _BR_DAY, "dd/MM/yyyy"),
        utc_day(instant),
    )


def parse_regulator_date(col: Column) -> Column:
    """A regulator date: yyyy-MM-dd, dd/MM/yyyy, or a month (MM/yyyy, yyyy-MM) as its first day."""
    text = trim_space(col)
    return F.coalesce(
        _day(text, _ISO_DAY, "yyyy-MM-dd"),
        _day(text, _BR_DAY, "dd/MM/yyyy"),
        F.when(text.rlike(_BR_MONTH), F.try_to_date(F.concat(F.lit("01/"), text), "dd/MM/yyyy")),
        F.when(text.rlike(_ISO_MONTH), F.try_to_date(F.concat(text, F.lit("-01")), "yyyy-MM-dd")),
    )
