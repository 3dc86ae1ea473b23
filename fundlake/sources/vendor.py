"""Saved vendor JSON responses: fund-list pages and per-ticker detail modules.

Responses are rows ``(response_id, ticker, module, body, ingested_at)`` (list
pages carry ``page`` instead of a ticker).  Bodies are parsed with
``from_json`` against declared schemas, so malformed or error bodies yield
NULL structures rather than failures, and every step is a native expression.
The ticker comes from the request, trimmed and upper-cased, never from the
body's ``symbol``; only ``results[0]`` is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.functions import (
    clean_ticker,
    distribution_event_id,
    distribution_kind,
    is_valid_ticker,
    parse_vendor_date,
    utc_day,
    utc_day_of_epoch,
    vendor_mandate,
    vendor_segment,
)

LIST_PAGE_SCHEMA = T.StructType([
    T.StructField("stocks", T.ArrayType(T.StructType([
        T.StructField("stock", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("longName", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("sector", T.StringType()),
    ]))),
    T.StructField("hasNextPage", T.BooleanType()),
])

BAR_SCHEMA = T.StructType([
    T.StructField("date", T.LongType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("adjustedClose", T.DoubleType()),
])

CASH_DIVIDEND_SCHEMA = T.StructType([
    T.StructField("assetIssued", T.StringType()),
    T.StructField("paymentDate", T.StringType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField("relatedTo", T.StringType()),
    T.StructField("approvedOn", T.StringType()),
    T.StructField("isinCode", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("lastDatePrior", T.StringType()),
    T.StructField("recordDate", T.StringType()),
])

DETAIL_SCHEMA = T.StructType([
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("symbol", T.StringType()),
        T.StructField("historicalDataPrice", T.ArrayType(BAR_SCHEMA)),
        T.StructField("dividendsData", T.StructType([
            T.StructField("cashDividends", T.ArrayType(CASH_DIVIDEND_SCHEMA)),
        ])),
        T.StructField("defaultKeyStatistics", T.StructType([
            T.StructField("bookValue", T.DoubleType()),
            T.StructField("priceToBook", T.DoubleType()),
            T.StructField("sharesOutstanding", T.DoubleType()),
        ])),
        T.StructField("financialData", T.StructType([
            T.StructField("totalAssets", T.DoubleType()),
        ])),
    ]))),
    T.StructField("error", T.BooleanType()),
    T.StructField("message", T.StringType()),
])


def _requests(responses: DataFrame, module: str) -> DataFrame:
    """Responses of one module with a valid requested ticker, body parsed."""
    ticker = clean_ticker(F.col("ticker"))
    return (
        responses.where(F.col("module") == module)
        .select(
            "response_id",
            ticker.alias("ticker"),
            F.from_json("body", DETAIL_SCHEMA).alias("doc"),
            "ingested_at",
        )
        .where(is_valid_ticker(F.col("ticker")))
    )


def clean_identifiers(responses: DataFrame) -> DataFrame:
    """Each response's requested ticker standardised, with a validity flag."""
    cleaned = clean_ticker(F.col("ticker"))
    return responses.select("response_id", cleaned.alias("ticker_clean"), is_valid_ticker(cleaned).alias("ticker_valid"))


def scan_fund_list(pages: DataFrame) -> DataFrame:
    """Vendor list pages flattened to one row per listed fund with a valid ticker.

    ``position`` is the 0-based index inside the page; name is longName when
    present and not empty, else name; segment and mandate come from the
    sector text.  Repeated pages and tickers stay as separate rows.
    """
    exploded = pages.select(
        "response_id", "page", "ingested_at",
        F.posexplode(F.from_json("body", LIST_PAGE_SCHEMA).getField("stocks")).alias("position", "s"),
    )
    ticker = clean_ticker(F.col("s.stock"))
    segment = vendor_segment(F.col("s.sector"))
    return (
        exploded.select(
            "response_id", "page", F.col("position").cast("int").alias("position"),
            ticker.alias("ticker"),
            F.coalesce(F.nullif(F.col("s.longName"), F.lit("")), F.col("s.name")).alias("name"),
            F.col("s.sector").alias("sector"),
            segment.alias("segment"),
            "ingested_at",
        )
        .where(is_valid_ticker(F.col("ticker")))
        .withColumn("mandate", vendor_mandate(F.col("segment")))
        .withColumn("listed", F.lit(True))
    )


def classify_vendor_funds(pages: DataFrame) -> DataFrame:
    """Each distinct vendor sector text (over all stocks of all pages) with its labels."""
    sectors = (
        pages.select(F.explode(F.from_json("body", LIST_PAGE_SCHEMA).getField("stocks")).alias("s"))
        .select(F.col("s.sector").alias("sector"))
        .distinct()
    )
    segment = vendor_segment(F.col("sector"))
    return sectors.select("sector", segment.alias("segment")).withColumn("mandate", vendor_mandate(F.col("segment")))


def scan_price_history(responses: DataFrame, with_payload: bool = False) -> DataFrame:
    """Daily OHLCV bars from 'history' responses, keyed by the requested ticker.

    The bar's epoch-second date becomes its UTC day; absent or null numbers
    become 0.  Error bodies, empty results and missing price arrays give no
    rows; a bar repeated inside a response gives repeated rows.  With
    ``with_payload`` the source bar is kept as JSON text for the audit column.
    """
    req = _requests(responses, "history")
    bars = req.select(
        "response_id", "ticker", "ingested_at",
        F.explode(F.get(F.col("doc.results"), 0).getField("historicalDataPrice")).alias("bar"),
    )
    zero = F.lit(0.0)
    cols = [
        "response_id", "ticker",
        utc_day_of_epoch(F.col("bar.date")).alias("trade_date"),
        F.coalesce(F.col("bar.open"), zero).alias("open"),
        F.coalesce(F.col("bar.high"), zero).alias("high"),
        F.coalesce(F.col("bar.low"), zero).alias("low"),
        F.coalesce(F.col("bar.close"), zero).alias("close"),
        F.coalesce(F.col("bar.volume"), F.lit(0).cast("bigint")).alias("volume"),
        "ingested_at",
    ]
    if with_payload:
        cols.append(F.coalesce(F.to_json("bar"), F.lit("{}")).alias("payload"))
    return bars.where(F.col("bar.date").isNotNull()).select(*cols)


def scan_distributions(responses: DataFrame, with_payload: bool = False) -> DataFrame:
    """Typed, classified cash-distribution events from 'dividends' responses.

    ex_date comes from lastDatePrior (rows whose ex_date does not parse are
    dropped), announce_date from approvedOn, record_date from recordDate,
    payment_date from paymentDate (NULL when absent or unparsable); amount is
    the rate, 0 when absent; kind comes from the label; source is 'brapi'; the event id is
    built from the event's fields.
    """
    req = _requests(responses, "dividends")
    events = req.select(
        "response_id", "ticker", "ingested_at",
        F.explode(F.get(F.col("doc.results"), 0).getField("dividendsData").getField("cashDividends")).alias("d"),
    )
    typed = events.select(
        "response_id", "ticker",
        parse_vendor_date(F.col("d.lastDatePrior")).alias("ex_date"),
        parse_vendor_date(F.col("d.approvedOn")).alias("announce_date"),
        parse_vendor_date(F.col("d.recordDate")).alias("record_date"),
        parse_vendor_date(F.col("d.paymentDate")).alias("payment_date"),
        F.coalesce("d.rate", F.lit(0.0)).alias("amount"),
        distribution_kind(F.col("d.label")).alias("kind"),
        F.lit("brapi").alias("source"),
        "ingested_at",
        F.coalesce(F.to_json("d"), F.lit("{}")).alias("payload"),
    ).where(F.col("ex_date").isNotNull())
    eid = distribution_event_id(F.col("ticker"), F.col("ex_date"), F.col("payment_date"), F.col("kind"), F.col("amount"), F.col("source"))
    cols = ["response_id", eid.alias("event_id"), "ticker", "ex_date", "announce_date", "record_date", "payment_date",
            "amount", "kind", "source", "ingested_at"]
    if with_payload:
        cols.append("payload")
    return typed.select(*cols)


def _has_results(doc) -> F.Column:
    return F.coalesce(F.size(doc.getField("results")) > 0, F.lit(False))


def scan_fundamentals(responses: DataFrame, with_payload: bool = False) -> DataFrame:
    """One row per 'fundamentals' response with results: NAV, price-to-book, total assets.

    as_of is the UTC day of ingestion; a missing value or 0 becomes NULL;
    either statistics module may be absent.
    """
    req = _requests(responses, "fundamentals").where(_has_results(F.col("doc")))
    r0 = F.get(F.col("doc.results"), 0)
    stats = r0.getField("defaultKeyStatistics")
    fin = r0.getField("financialData")
    zero = F.lit(0.0)
    cols = [
        "response_id", "ticker",
        utc_day(F.col("ingested_at")).alias("as_of"),
        F.nullif(stats.getField("bookValue"), zero).alias("nav_per_share"),
        F.nullif(stats.getField("priceToBook"), zero).alias("pvp"),
        F.nullif(fin.getField("totalAssets"), zero).alias("assets_total"),
        "ingested_at",
    ]
    if with_payload:
        payload = F.to_json(F.struct(
            stats.getField("bookValue").alias("bookValue"),
            stats.getField("priceToBook").alias("priceToBook"),
            fin.getField("totalAssets").alias("totalAssets"),
        ))
        cols.append(F.coalesce(payload, F.lit("{}")).alias("payload"))
    return req.select(*cols)


def response_errors(responses: DataFrame, module: str) -> DataFrame:
    """Responses of a module that yield nothing: invalid ticker, error body or empty results."""
    ticker = clean_ticker(F.col("ticker"))
    doc = F.from_json("body", DETAIL_SCHEMA)
    parsed = responses.where(F.col("module") == module).select("response_id", ticker.alias("ticker"), doc.alias("doc"))
    reason = (
        F.when(~is_valid_ticker(F.col("ticker")), F.lit("invalid_ticker"))
        .when(F.col("doc").isNull(), F.lit("unparsable_body"))
        .when(F.coalesce(F.col("doc.error"), F.lit(False)), F.lit("error_body"))
        .when(~_has_results(F.col("doc")), F.lit("empty_results"))
    )
    return parsed.select("response_id", "ticker", reason.alias("reason")).where(F.col("reason").isNotNull())


def clean_dates(responses: DataFrame) -> DataFrame:
    """Each distinct date text of vendor distribution events, typed as a calendar day."""
    events = responses.where(F.col("module") == "dividends").select(
        F.explode(
            F.get(F.from_json("body", DETAIL_SCHEMA).getField("results"), 0).getField("dividendsData").getField("cashDividends")
        ).alias("d")
    )
    texts = events.select(F.explode(F.array("d.lastDatePrior", "d.approvedOn", "d.paymentDate", "d.recordDate")).alias("text"))
    distinct = texts.where(F.col("text").isNotNull()).distinct()
    return distinct.select("text", parse_vendor_date(F.col("text")).alias("parsed"))
