"""Canonical tables rebuilt from the raw tables.

``canon_prices``: one bar per (ticker, trade_date).  ``canon_distributions``:
one event per id, with missing ids rebuilt from the event's fields.
``combine_fundamentals``: vendor and regulator figures per (ticker, date),
vendor first.  ``fund_golden_record``: the newest vendor row merged with the
newest regulator filing.  ``latest_filing``: the newest filing per ticker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions import distribution_event_id
from fundlake.operators.dedupe import latest_per_key
from fundlake.tables import (
    BAR_COLUMNS,
    CANON_DISTRIBUTION_COLUMNS,
    CANON_FUND_COLUMNS,
    CANON_FUNDAMENTAL_COLUMNS,
    FUNDAMENTAL_MEASURES,
    PRICE_VALUES,
    RAW_FILING_COLUMNS,
    RAW_FUND_LIST_COLUMNS,
)

PRICE_KEY = ["ticker", "trade_date"]


def dedupe_quotes(raw_quotes: DataFrame) -> DataFrame:
    """The most recently ingested whole raw row per (ticker, trade_date).

    Ties on ``ingested_at`` go to the greatest open, high, low, close, volume,
    then payload; identical repeated rows collapse to one.
    """
    cols = ["ticker", "trade_date", *PRICE_VALUES, "payload", "ingested_at"]
    return latest_per_key(raw_quotes.select(*cols), PRICE_KEY, ["ingested_at", *PRICE_VALUES, "payload"], cols)


def canon_prices(raw_quotes: DataFrame) -> DataFrame:
    """Canonical bars: the newest landed bar per (ticker, trade_date), audit columns dropped.

    Ties on ``ingested_at`` go to the greatest open, high, low, close, volume
    (NULL last); the payload is never read.
    """
    cols = [*BAR_COLUMNS, "ingested_at"]
    latest = latest_per_key(raw_quotes.select(*cols), PRICE_KEY, ["ingested_at", *PRICE_VALUES], cols)
    return latest.select(*BAR_COLUMNS)


def fill_event_ids(raw_distributions: DataFrame) -> DataFrame:
    """Raw distributions with ``event_id`` rebuilt where it is NULL."""
    derived = distribution_event_id(
        F.col("ticker"), F.col("ex_date"), F.col("payment_date"), F.col("kind"), F.col("amount"), F.col("source")
    )
    return raw_distributions.withColumn("event_id", F.coalesce(F.col("event_id"), derived))


def latest_distributions(raw_distributions: DataFrame) -> DataFrame:
    """Raw distribution rows, ids filled, newest per id (ties: other columns descending)."""
    cols = ["event_id", "ticker", "ex_date", "announce_date", "record_date", "payment_date", "amount", "kind", "source", "ingested_at"]
    filled = fill_event_ids(raw_distributions).select(*cols)
    return latest_per_key(filled, ["event_id"], ["ingested_at"], cols)


def canon_distributions(raw_distributions: DataFrame) -> DataFrame:
    """Canonical distribution events keyed by event id.

    A corrected amount has a new id, so it is a second event, never a replacement.
    """
    return (
        latest_distributions(raw_distributions)
        .withColumnRenamed("amount", "amount_per_share")
        .select(*CANON_DISTRIBUTION_COLUMNS)
    )


def latest_vendor_fundamentals(raw_fundamentals: DataFrame) -> DataFrame:
    """The newest raw vendor fundamentals row per (ticker, as_of)."""
    cols = ["ticker", "as_of", *FUNDAMENTAL_MEASURES, "ingested_at"]
    return latest_per_key(raw_fundamentals.select(*cols), ["ticker", "as_of"], ["ingested_at"], cols)


def latest_filings_by_month(raw_filings: DataFrame) -> DataFrame:
    """Filings with a ticker, the newest per (ticker, reference_month)."""
    cols = [c for c in RAW_FILING_COLUMNS if c != "payload"]
    with_ticker = raw_filings.where(F.col("ticker") != "").select(*cols)
    return latest_per_key(with_ticker, ["ticker", "reference_month"], ["ingested_at"], cols)


def combine_fundamentals(raw_fundamentals: DataFrame, raw_filings: DataFrame) -> DataFrame:
    """Vendor and regulator fundamentals per (ticker, date), vendor first per column.

    A full outer join on the ticker and the exact date (the filing's
    reference_month); filings without a ticker are left out.  pvp,
    liquidity_90d and occupancy_rate exist only on the vendor side.
    """
    v = latest_vendor_fundamentals(raw_fundamentals).alias("v")
    r = (
        latest_filings_by_month(raw_filings)
        .select("ticker", F.col("reference_month").alias("as_of"), "nav_per_share", "assets_total",
                "equity_total", "num_investors", "vacancy_physical", "vacancy_financial")
        .alias("r")
    )
    joined = v.join(r, ["ticker", "as_of"], "full")
    shared = {"nav_per_share", "assets_total", "equity_total", "num_investors", "vacancy_physical", "vacancy_financial"}
    measures = [
        F.coalesce(F.col(f"v.{m}"), F.col(f"r.{m}")).alias(m) if m in shared else F.col(f"v.{m}").alias(m)
        for m in FUNDAMENTAL_MEASURES
    ]
    return joined.select("ticker", "as_of", *measures).select(*CANON_FUNDAMENTAL_COLUMNS)


def latest_filing(raw_filings: DataFrame, columns=None) -> DataFrame:
    """The newest filing per non-empty ticker, by reference_month then ingested_at.

    Ties go to the other columns descending, NULL last.  Tickers are used as
    stored (case and spaces are not changed).
    """
    columns = list(columns) if columns is not None else [c for c in raw_filings.columns]
    return latest_per_key(
        raw_filings.where(F.col("ticker") != "").select(*columns),
        ["ticker"],
        ["reference_month", "ingested_at"],
        columns,
    )


def latest_fund_rows(raw_fund_list: DataFrame) -> DataFrame:
    """The newest raw fund-list row per ticker (ties: other columns descending)."""
    cols = [c for c in RAW_FUND_LIST_COLUMNS if c in raw_fund_list.columns]
    return latest_per_key(raw_fund_list.select(*cols), ["ticker"], ["ingested_at"], cols)


def _present(col: str):
    return F.nullif(F.col(col), F.lit(""))


def fund_golden_record(raw_fund_list: DataFrame, raw_filings: DataFrame) -> DataFrame:
    """One fund row per vendor ticker, gaps filled from the newest filing.

    Precedence (an empty string counts as missing except for the filing's
    cnpj and isin): cnpj, isin from the vendor, else the filing; name from the
    vendor's long then short name, else the filing, else the ticker; segment,
    mandate and administrator from the vendor, else the filing; manager from
    the vendor; listed from the vendor, else the filing, else true.
    """
    v = latest_fund_rows(raw_fund_list).drop("payload", "ingested_at").alias("v")
    r = latest_filing(
        raw_filings, ["ticker", "reference_month", "ingested_at", "cnpj", "isin", "name", "segment", "mandate", "administrator", "listed"]
    ).alias("r")
    joined = v.join(r, "ticker", "left")
    return joined.select(
        F.col("ticker"),
        F.coalesce(_present("v.cnpj"), F.col("r.cnpj")).alias("cnpj"),
        F.coalesce(_present("v.isin"), F.col("r.isin")).alias("isin"),
        F.coalesce(_present("v.long_name"), _present("v.short_name"), _present("r.name"), F.col("ticker")).alias("name"),
        F.coalesce(_present("v.segment"), _present("r.segment")).alias("segment"),
        F.coalesce(_present("v.mandate"), _present("r.mandate")).alias("mandate"),
        _present("v.manager").alias("manager"),
        F.coalesce(_present("v.administrator"), _present("r.administrator")).alias("administrator"),
        F.lit(None).cast("date").alias("ipo_date"),
        F.coalesce(F.col("v.listed"), F.col("r.listed"), F.lit(True)).alias("listed"),
    ).select(*CANON_FUND_COLUMNS)
