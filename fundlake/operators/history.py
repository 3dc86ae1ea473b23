"""Reports over a fund's whole history: total return, missing trading days, coming dates, property vacancy.

Every window runs within one fund, whose rows are bounded by the trading
calendar once repeated landings are folded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.operators.metrics import day

CASH_KINDS = ("dividend", "amortization")


def total_return_history(prices: DataFrame, distributions: DataFrame) -> DataFrame:
    """Daily index of every fund with its cash distributions reinvested, 100 on its first bar.

    Bars without a positive close are missing quotes and left out.  A
    distribution counts on the first bar on or after its ex-date; one that
    falls on or before the fund's first bar, or after its last, never counts.
    """
    bars = prices.where((F.col("close") > 0) & ~F.isnan("close")).select(
        "ticker", F.col("trade_date").alias("at"), "close", F.lit(None).cast("double").alias("amount"))
    cash = distributions.where(F.col("kind").isin(*CASH_KINDS)).select(
        "ticker", F.col("ex_date").alias("at"), F.lit(None).cast("double").alias("close"), F.col("amount_per_share").alias("amount"))
    # A fund's next bar, seen from each of its bars and events.
    onward = Window.partitionBy("ticker").orderBy("at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    next_bar = F.min(F.when(F.col("close").isNotNull(), F.col("at"))).over(onward)
    days = bars.unionByName(cash).withColumn("trade_date", next_bar).where(F.col("trade_date").isNotNull()).groupBy(
        "ticker", "trade_date").agg(F.max("close").alias("close"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"))
    by_day = Window.partitionBy("ticker").orderBy("trade_date")
    before = F.lag("close").over(by_day)
    grown = days.select(
        "ticker", "trade_date", "close",
        F.when(before.isNull(), F.lit(0.0)).otherwise(F.col("amount")).alias("distributed"),
        F.when(before.isNull(), F.lit(100.0)).otherwise((F.col("close") + F.col("amount")) / before).alias("growth"),
    )
    index = F.product("growth").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return grown.select("ticker", "trade_date", "close", "distributed", index.alias("total_return_index"))


def price_gaps(raw_quotes: DataFrame, exchange_bars: DataFrame) -> DataFrame:
    """Unbroken runs of market days that a fund has no bar for, and how many of them the exchange files hold.

    A market day is one on which any fund has a bar.  Days before a fund's
    first bar or after its last are no gap.
    """
    present = raw_quotes.select("ticker", "trade_date", F.lit(1).alias("present"))
    # One row per market day: bounded by the calendar, so one window over all of them stays small.
    in_order = Window.orderBy("trade_date")
    market = present.select("trade_date").distinct().select(
        "trade_date", F.row_number().over(in_order).alias("number"),
        F.lag("trade_date").over(in_order).alias("day_before"), F.lead("trade_date").over(in_order).alias("day_after"))
    offered = exchange_bars.select("ticker", "trade_date", F.lit(0).alias("present"))
    known = present.unionByName(offered).groupBy("ticker", "trade_date").agg(F.max("present").alias("present")).join(market, "trade_date")
    by_day = Window.partitionBy("ticker").orderBy("trade_date")
    bars = known.withColumn("offered", F.sum(1 - F.col("present")).over(by_day)).where("present = 1")
    runs = bars.select(
        "ticker",
        F.lag("day_after").over(by_day).alias("gap_from"), F.col("day_before").alias("gap_to"),
        (F.col("number") - F.lag("number").over(by_day) - 1).cast("bigint").alias("missing_days"),
        (F.col("offered") - F.lag("offered").over(by_day)).alias("fillable_days"),
    )
    return runs.where("missing_days > 0")


def distribution_calendar(distributions: DataFrame, as_of) -> DataFrame:
    """Calendar entries for every ex, record and payment date on or after ``as_of``, in the serving shape.

    Events that share a fund, a date and a kind of date give one entry.  Ids
    are unique within one written calendar.
    """
    dates = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_date").alias("at")) for kind in ("ex", "record", "payment")])
    coming = distributions.select("ticker", "source", F.inline(dates)).where(F.col("at") >= day(as_of))
    entries = coming.groupBy("ticker", "at", "kind").agg(F.min("source").alias("source"))
    return entries.select(
        F.monotonically_increasing_id().alias("id"), "ticker", F.date_format("at", "yyyy-MM-dd").alias("event_date"), "kind",
        F.concat("ticker", F.lit(" "), "kind", F.lit(" date")).alias("description"), "source",
    )


def fund_property_vacancy(properties: DataFrame, filings: DataFrame) -> DataFrame:
    """Vacancy and delinquency of each fund's properties per quarter, weighted by their share of revenue.

    ``properties`` are the scanned property lines; the newest archive restates
    a fund's whole quarter.  The ticker comes from the fund's newest filing
    that has one.
    """
    def weighted(ratio: str):
        weight = F.when(F.col(ratio).isNotNull(), F.col("revenue_share"))
        return F.try_divide(F.sum(F.col(ratio) * weight), F.sum(F.when(weight.isNotNull(), weight)))

    quarter = ["cnpj", "reference_quarter"]
    per_archive = properties.groupBy(*quarter, "archive_id").agg(
        F.count(F.lit(1)).alias("properties"), weighted("vacancy").alias("vacancy"),
        weighted("delinquency").alias("delinquency"), F.max("vacancy").alias("vacancy_max"))
    values = ["properties", "vacancy", "delinquency", "vacancy_max"]
    newest = per_archive.groupBy(*quarter).agg(F.max_by(F.struct(*values), "archive_id").alias("v"))
    tickers = filings.where(F.col("ticker") != "").groupBy("cnpj").agg(
        F.max(F.struct("reference_month", "ingested_at", "ticker")).getField("ticker").alias("ticker"))
    return newest.join(tickers, "cnpj", "left").select(*quarter, "ticker", *[F.col(f"v.{name}").alias(name) for name in values])
