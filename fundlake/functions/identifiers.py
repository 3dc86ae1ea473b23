"""Tickers, CNPJ tax ids and ISIN security ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A fund ticker: four ASCII letters then two digits, e.g. QABC11.
TICKER_PATTERN = r"^[A-Z]{4}[0-9]{2}\z"
# A fund ISIN: BR, the four ticker letters, CTF, then digits.
FUND_ISIN_PATTERN = r"^BR([A-Z]{4})CTF[0-9]+\z"


def trim_space(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs, no-break spaces)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+\z", "")


def clean_ticker(col: Column) -> Column:
    """A requested ticker trimmed and upper-cased."""
    return F.upper(trim_space(col))


def is_valid_ticker(cleaned: Column) -> Column:
    """True when a cleaned ticker is four letters then two digits; NULL stays invalid."""
    return F.coalesce(cleaned.rlike(TICKER_PATTERN), F.lit(False))


def cnpj_digits(col: Column) -> Column:
    """A CNPJ reduced to its ASCII digits, with no length or checksum test."""
    return F.regexp_replace(col, r"[^0-9]", "")


def ticker_from_isin(col: Column) -> Column:
    """The fund ticker an ISIN names (letters + '11'), or '' when it names none."""
    isin = F.upper(trim_space(F.coalesce(col, F.lit(""))))
    return F.when(isin.rlike(FUND_ISIN_PATTERN), F.concat(F.regexp_extract(isin, FUND_ISIN_PATTERN, 1), F.lit("11"))).otherwise(F.lit(""))
