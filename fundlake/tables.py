"""Reading the lake's tables and the canonical column sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_QUOTE_COLUMNS = ["ticker", "trade_date", "open", "high", "low", "close", "volume", "payload", "ingested_at"]
BAR_COLUMNS = ["ticker", "trade_date", "open", "high", "low", "close", "volume"]
PRICE_VALUES = ["open", "high", "low", "close", "volume"]

RAW_DISTRIBUTION_COLUMNS = [
    "event_id", "ticker", "ex_date", "announce_date", "record_date", "payment_date",
    "amount", "kind", "source", "payload", "ingested_at",
]

FUNDAMENTAL_MEASURES = [
    "nav_per_share", "pvp", "assets_total", "equity_total", "num_investors",
    "liquidity_90d", "vacancy_physical", "vacancy_financial", "occupancy_rate",
]
RAW_FUNDAMENTAL_COLUMNS = ["ticker", "as_of", *FUNDAMENTAL_MEASURES, "payload", "ingested_at"]

RAW_FUND_LIST_COLUMNS = [
    "ticker", "cnpj", "isin", "short_name", "long_name", "segment", "mandate",
    "manager", "administrator", "listed", "payload", "ingested_at",
]

FILING_MEASURES = [
    "num_investors", "assets_total", "equity_total", "shares_outstanding", "nav_per_share",
    "dividend_yield_month", "amortization_month", "vacancy_physical", "vacancy_financial",
    "real_estate_total", "financial_asset_total",
]
RAW_FILING_COLUMNS = [
    "cnpj", "ticker", "reference_month", "name", "isin", "segment", "mandate",
    "administrator", "listed", *FILING_MEASURES, "payload", "ingested_at",
]

CANON_FUND_COLUMNS = [
    "ticker", "cnpj", "isin", "name", "segment", "mandate", "manager",
    "administrator", "ipo_date", "listed",
]
CANON_DISTRIBUTION_COLUMNS = [
    "event_id", "ticker", "ex_date", "announce_date", "record_date", "payment_date",
    "amount_per_share", "kind", "source",
]
CANON_FUNDAMENTAL_COLUMNS = ["ticker", "as_of", *FUNDAMENTAL_MEASURES]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a lake folder, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
