"""Raw-table rows built from scanned sources, and retry-safe selection of new rows.

A landed row keeps the source's audit payload and ingestion time.  Landing is
append-only; a retry must add nothing, so a row's identity is its key plus
``ingested_at`` and a batch is reduced to the identities not yet landed.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions import clean_ticker, is_valid_ticker, utc_day
from fundlake.operators.dedupe import latest_per_key
from fundlake.sources import vendor
from fundlake.tables import (
    RAW_DISTRIBUTION_COLUMNS,
    RAW_FILING_COLUMNS,
    RAW_FUND_LIST_COLUMNS,
    RAW_FUNDAMENTAL_COLUMNS,
    RAW_QUOTE_COLUMNS,
)

QUOTE_IDENTITY = ["ticker", "trade_date", "ingested_at"]
DISTRIBUTION_IDENTITY = ["event_id", "ingested_at"]
FUNDAMENTAL_IDENTITY = ["ticker", "as_of", "ingested_at"]
FUND_LIST_IDENTITY = ["ticker", "ingested_at"]
FILING_IDENTITY = ["cnpj", "reference_month", "ingested_at"]


def for_tickers(responses: DataFrame, tickers: DataFrame | None) -> DataFrame:
    """Responses whose cleaned ticker is in ``tickers`` (all responses when None)."""
    if tickers is None:
        return responses
    keyed = responses.withColumn("__t", clean_ticker(F.col("ticker")))
    return keyed.join(tickers.select(F.col("ticker").alias("__t")).distinct(), "__t", "left_semi").drop("__t")


def price_rows(responses: DataFrame) -> DataFrame:
    """Raw quote rows from saved 'history' responses; the payload is the source bar."""
    return vendor.scan_price_history(responses, with_payload=True).select(*RAW_QUOTE_COLUMNS)


def distribution_rows(responses: DataFrame) -> DataFrame:
    """Raw distribution rows from saved 'dividends' responses; the payload is the source event."""
    return vendor.scan_distributions(responses, with_payload=True).select(*RAW_DISTRIBUTION_COLUMNS)


def fundamental_rows(responses: DataFrame) -> DataFrame:
    """Raw fundamentals rows (one per response with results), regulator-only measures NULL."""
    scanned = vendor.scan_fundamentals(responses, with_payload=True)
    nulls = {
        "equity_total": "double", "num_investors": "bigint", "liquidity_90d": "double",
        "vacancy_physical": "double", "vacancy_financial": "double", "occupancy_rate": "double",
    }
    for c, t in nulls.items():
        scanned = scanned.withColumn(c, F.lit(None).cast(t))
    return scanned.select(*RAW_FUNDAMENTAL_COLUMNS)


def fund_list_rows(universe: DataFrame, run_ts) -> DataFrame:
    """Raw fund-list rows from universe rows: the name goes to long_name, short_name and manager stay ''."""
    empty = F.lit("")
    payload = F.to_json(F.struct(F.col("ticker"), F.col("name")))
    return universe.select(
        "ticker",
        F.coalesce(F.col("cnpj"), empty).alias("cnpj"),
        F.coalesce(F.col("isin"), empty).alias("isin"),
        empty.alias("short_name"),
        F.coalesce(F.col("name"), empty).alias("long_name"),
        F.coalesce(F.col("segment"), empty).alias("segment"),
        F.coalesce(F.col("mandate"), empty).alias("mandate"),
        empty.alias("manager"),
        F.coalesce(F.col("administrator"), empty).alias("administrator"),
        F.lit(True).alias("listed"),
        payload.alias("payload"),
        F.lit(run_ts).cast("timestamp").alias("ingested_at"),
    ).select(*RAW_FUND_LIST_COLUMNS)


def filing_rows(consolidated: DataFrame, run_ts) -> DataFrame:
    """Raw filing rows from consolidated filings, stamped with the run time."""
    return consolidated.withColumn("ingested_at", F.lit(run_ts).cast("timestamp")).select(*RAW_FILING_COLUMNS)


def filter_reference_month(filings: DataFrame, month: str) -> DataFrame:
    """Filings of one calendar month (``yyyy-MM``), whatever the day, as a pushable date range."""
    start = F.to_date(F.lit(f"{month}-01"))
    return filings.where((F.col("reference_month") >= start) & (F.col("reference_month") < F.add_months(start, 1)))


def filter_price_window(quotes: DataFrame, tickers: Sequence[str] | DataFrame | None, start=None, end=None) -> DataFrame:
    """Raw bars of the chosen tickers between two days, both inclusive and optional.

    A requested ticker given as text that is not four letters then two
    digits (after trimming and upper-casing) is an error.
    """
    from fundlake.operators.metrics import day

    out = quotes
    if isinstance(tickers, DataFrame):
        # The requested set is the fund universe (small); a few invalid examples are enough to report.
        requested = tickers.select(clean_ticker(F.col("ticker")).alias("ticker")).distinct()
        bad = [r["ticker"] for r in requested.where(~is_valid_ticker(F.col("ticker"))).limit(5).collect()]
        if bad:
            raise ValueError(f"invalid tickers requested: {bad}")
        out = out.join(requested, "ticker", "left_semi")
    elif tickers is not None:
        cleaned = [t.strip().upper() for t in tickers]
        bad = [t for t, c in zip(tickers, cleaned) if not re.fullmatch(r"[A-Z]{4}[0-9]{2}", c)]
        if bad:
            raise ValueError(f"invalid tickers requested: {bad}")
        out = out.where(F.col("ticker").isin(*cleaned))
    if start is not None:
        out = out.where(F.col("trade_date") >= day(start))
    if end is not None:
        out = out.where(F.col("trade_date") <= day(end))
    return out


def not_yet_landed(batch: DataFrame, existing: DataFrame, identity: Sequence[str]) -> DataFrame:
    """Batch rows whose identity is not landed yet, one row per identity.

    When the batch repeats an identity with other values, the row greatest by
    the other columns (descending, NULL last) is kept, the same tie-break the
    canonical tables use, so a rerun lands the same row.
    """
    identity = list(identity)
    rest = [c for c in batch.columns if c not in identity]
    unique = latest_per_key(batch, identity, order=rest)
    return unique.join(existing.select(*identity), identity, "left_anti")


def ingest_days(batch: DataFrame) -> list:
    """The distinct UTC ingest days of a batch or of its responses (a short list: one run spans a day or two)."""
    return sorted(r["d"] for r in batch.select(utc_day(F.col("ingested_at")).alias("d")).distinct().collect())
