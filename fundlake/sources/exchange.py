"""Exchange fixed-width daily quote files (one 245-byte Latin-1 record per line).

Lines are rows ``(line_id, file_name, line binary)``.  Decoding the bytes as
ISO-8859-1 maps every byte to one character, so ``substring`` positions are
byte positions.  Record type ``00`` is a header, ``99`` a trailer and ``01`` a
quote; only quotes are read.  Every check is a native expression, so the
scan is one narrow stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions import is_valid_ticker, trim_space

# 1-based byte positions and lengths of the quote record fields.
RECORD_TYPE = (1, 2)
TRADE_DATE = (3, 8)
TICKER = (13, 12)
OPEN = (57, 13)
HIGH = (70, 13)
LOW = (83, 13)
CLOSE = (109, 13)
VOLUME = (153, 18)
MIN_QUOTE_LENGTH = 188
QUOTE_RECORD = "01"

_PRICE_FIELDS = {"open": OPEN, "high": HIGH, "low": LOW, "close": CLOSE}


def _field(text: Column, pos: tuple[int, int]) -> Column:
    return F.substring(text, pos[0], pos[1])


def _blank(cell: Column) -> Column:
    return trim_space(cell) == ""


def _digits(cell: Column) -> Column:
    return cell.rlike(r"^[0-9]+\z")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Quote records with typed fields and a reject reason (NULL when accepted).

    Checks, in order: a record type other than '01' is skipped; a record
    shorter than 188 bytes is rejected as short_record; a ticker that is not
    four letters and two digits is skipped; a date that is not a real
    yyyyMMdd day is rejected as bad_date; a number field that is neither
    blank nor all digits is rejected as bad_number.
    """
    text = F.decode(F.col("line"), "ISO-8859-1")
    base = lines.select(
        "line_id", "file_name",
        F.octet_length(F.col("line")).alias("raw_length"),
        text.alias("text"),
    ).select(
        "line_id", "file_name", "raw_length",
        _field(F.col("text"), RECORD_TYPE).alias("record_type"),
        trim_space(_field(F.col("text"), TICKER)).alias("ticker"),
        _field(F.col("text"), TRADE_DATE).alias("date_text"),
        *[_field(F.col("text"), pos).alias(f"{name}_text") for name, pos in _PRICE_FIELDS.items()],
        _field(F.col("text"), VOLUME).alias("volume_text"),
    )
    short = F.col("raw_length") < MIN_QUOTE_LENGTH
    trade_date = F.when(_digits(F.col("date_text")) & (F.length("date_text") == 8), F.try_to_date(F.col("date_text"), "yyyyMMdd"))
    numbers = [f"{n}_text" for n in _PRICE_FIELDS] + ["volume_text"]
    bad_number = None
    for c in numbers:
        bad = ~_blank(F.col(c)) & ~_digits(F.col(c))
        bad_number = bad if bad_number is None else (bad_number | bad)
    candidates = base.where(F.col("record_type") == QUOTE_RECORD).withColumn("trade_date", trade_date)
    kept = candidates.where(short | is_valid_ticker(F.col("ticker")))
    reason = (
        F.when(short, F.lit("short_record"))
        .when(F.col("trade_date").isNull(), F.lit("bad_date"))
        .when(bad_number, F.lit("bad_number"))
    )

    def number(c: str) -> Column:
        return F.when(_blank(F.col(c)), F.lit(0)).otherwise(F.col(c).try_cast("bigint"))

    return kept.select(
        "line_id", "file_name", "raw_length", "ticker", "trade_date",
        *[(number(f"{n}_text") / F.lit(100.0)).alias(n) for n in _PRICE_FIELDS],
        number("volume_text").cast("bigint").alias("volume"),
        reason.alias("reject_reason"),
    )


def scan_fixed_width_quotes(lines: DataFrame) -> DataFrame:
    """Accepted quote records as daily bars of fund tickers; repeated lines stay repeated."""
    return accepted_quotes(classify_lines(lines))


def accepted_quotes(classified: DataFrame) -> DataFrame:
    """The daily bars among rows of :func:`classify_lines`."""
    return classified.where(F.col("reject_reason").isNull()).select(
        "line_id", "file_name", "ticker", "trade_date", "open", "high", "low", "close", "volume"
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Quote records set apart, with line, file and reason."""
    return classify_lines(lines).where(F.col("reject_reason").isNotNull()).select(
        "line_id", "file_name", F.col("reject_reason").alias("reason")
    )


def quarantine_rejects(lines: DataFrame) -> DataFrame:
    """Every quote record that is not skipped, with its reject reason (NULL when accepted)."""
    return classify_lines(lines).select("line_id", "file_name", "reject_reason")


def backfill_rows(lines: DataFrame, run_ts) -> DataFrame:
    """Accepted records in the raw quote shape, with a small lineage payload."""
    acc = classify_lines(lines).where(F.col("reject_reason").isNull())
    payload = F.to_json(F.struct(F.lit("b3_cotahist").alias("source"), F.col("raw_length").alias("raw_length")))
    return acc.select(
        "ticker", "trade_date", "open", "high", "low", "close", "volume",
        payload.alias("payload"),
        F.lit(run_ts).cast("timestamp").alias("ingested_at"),
    )


def reconcile_exchange_prices(prices: DataFrame, lines: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Vendor closes against exchange closes per (ticker, day) present on both sides.

    On the exchange side the record with the greatest line_id wins for a
    repeated day.
    """
    ex = scan_fixed_width_quotes(lines)
    ex_best = ex.groupBy("ticker", "trade_date").agg(F.max(F.struct("line_id", "close")).alias("b")).select(
        "ticker", "trade_date", F.col("b.close").alias("exchange_close")
    )
    vendor = prices.select("ticker", "trade_date", F.col("close").alias("vendor_close"))
    j = vendor.join(ex_best, ["ticker", "trade_date"], "inner")
    diff = F.abs(F.col("vendor_close") - F.col("exchange_close"))
    return j.select("ticker", "trade_date", "vendor_close", "exchange_close", diff.alias("abs_diff"), (diff <= F.lit(tolerance)).alias("agrees"))
