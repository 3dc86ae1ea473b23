"""The serving contract: consumer-facing shapes and the consumer's lookups.

Serving tables carry dates as ISO text where the contract says so, booleans as
0/1 and NULL instead of empty optional text.  The lookups (first funds by
ticker, one fund's newest bar or fundamentals, its distribution history, the
yield screen) filter on literal values so that Parquet row groups are skipped
by their statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.operators.metrics import day

SERVING_FUND_COLUMNS = ["ticker", "cnpj", "name", "segment", "mandate", "manager", "administrator", "ipo_date", "listed"]
SERVING_SNAPSHOT_COLUMNS = [
    "ticker", "last_close", "last_close_date", "dy_trailing_12m", "dy_forward_est", "avg_daily_volume_90d",
    "volatility_90d", "max_drawdown_1y", "pvp", "segment", "mandate", "updated_at",
]


def _optional(col: str):
    return F.nullif(F.col(col), F.lit(""))


def funds_from_fund_list(latest_rows: DataFrame) -> DataFrame:
    """Canonical-shaped funds from the newest fund-list rows: the display name resolved.

    name is long_name if not empty, else short_name if not empty, else the ticker.
    """
    return latest_rows.select(
        "ticker", "cnpj", "isin",
        F.coalesce(_optional("long_name"), _optional("short_name"), F.col("ticker")).alias("name"),
        "segment", "mandate", "manager", "administrator",
        F.lit(None).cast("date").alias("ipo_date"),
        "listed",
    )


def project_serving(funds: DataFrame) -> DataFrame:
    """Canonical funds in the serving shape.

    Optional text (cnpj, manager, administrator, segment, mandate) turns ''
    into NULL; ipo_date becomes ISO text; listed becomes 1, or 0 when false
    or NULL; isin is dropped.
    """
    return funds.select(
        "ticker",
        _optional("cnpj").alias("cnpj"),
        F.col("name"),
        _optional("segment").alias("segment"),
        _optional("mandate").alias("mandate"),
        _optional("manager").alias("manager"),
        _optional("administrator").alias("administrator"),
        F.date_format("ipo_date", "yyyy-MM-dd").alias("ipo_date"),
        F.coalesce(F.col("listed").cast("int"), F.lit(0)).alias("listed"),
    )


def rollup_distributions(distributions: DataFrame) -> DataFrame:
    """One serving row per (ticker, ex_date, kind) from canonical events.

    amount sums the events (a correction with a new amount adds to the old
    one); the other dates are the earliest non-NULL and source the smallest.
    """
    return distributions.groupBy("ticker", "ex_date", "kind").agg(
        F.sum("amount_per_share").alias("amount"),
        F.min("announce_date").alias("announce_date"),
        F.min("record_date").alias("record_date"),
        F.min("payment_date").alias("payment_date"),
        F.min("source").alias("source"),
    )


def upcoming_distributions(rollup: DataFrame, as_of) -> DataFrame:
    """Serving distributions going ex on or after as_of, by ex_date, ticker, kind."""
    return rollup.where(F.col("ex_date") >= day(as_of)).orderBy("ex_date", "ticker", "kind")


def list_funds(serving_funds: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` serving funds in ticker order (a consumer's list page)."""
    return (
        serving_funds.select("ticker", "cnpj", "name", "segment", "mandate", "listed")
        .orderBy("ticker")
        .limit(n)
    )


def latest_price(prices: DataFrame, ticker: str) -> DataFrame:
    """The newest canonical bar of one ticker (exact match); no row when it has none."""
    return prices.where(F.col("ticker") == F.lit(ticker)).orderBy(F.col("trade_date").desc()).limit(1)


def distribution_history(rollup: DataFrame, ticker: str) -> DataFrame:
    """All serving distributions of one ticker, newest ex_date first, then by kind."""
    return (
        rollup.where(F.col("ticker") == F.lit(ticker))
        .select("ticker", "ex_date", "kind", "amount", "payment_date")
        .orderBy(F.col("ex_date").desc(), F.col("kind").asc())
    )


def latest_fundamentals(fundamentals: DataFrame, ticker: str) -> DataFrame:
    """The newest full canonical fundamentals row of one ticker, NULLs kept."""
    return fundamentals.where(F.col("ticker") == F.lit(ticker)).orderBy(F.col("as_of").desc()).limit(1)


def screen_funds(snapshots: DataFrame, min_yield: float = 0.05, k: int = 10) -> DataFrame:
    """The top ``k`` funds with trailing yield >= ``min_yield``, ties by ticker, with a 1-based rank.

    ``orderBy().limit(k)`` is planned as a per-partition top-k followed by a
    merge of k rows per partition; the rank is numbered on those k rows only.
    """
    order = [F.col("dy_trailing_12m").desc(), F.col("ticker").asc()]
    top = snapshots.where(F.col("dy_trailing_12m") >= F.lit(min_yield)).select("ticker", "dy_trailing_12m").orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "ticker", "dy_trailing_12m")


def serving_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshots in the serving shape: twelve columns, dates as ISO text, '' as NULL."""
    return snapshots.select(
        "ticker", "last_close",
        F.date_format("last_close_date", "yyyy-MM-dd").alias("last_close_date"),
        "dy_trailing_12m", "dy_forward_est", "avg_daily_volume_90d", "volatility_90d", "max_drawdown_1y", "pvp",
        _optional("segment").alias("segment"),
        _optional("mandate").alias("mandate"),
        F.date_format("updated_at", "yyyy-MM-dd").alias("updated_at"),
    )


def segment_summary(snapshots: DataFrame) -> DataFrame:
    """Per segment of the serving snapshots: funds, funds with a yield, median trailing yield and price-to-book.

    The input holds one row per fund, so each segment group is bounded by the
    fund universe; the medians are exact (interpolated between the two middle
    values for an even count) and NULL metrics are left out of them.  Funds
    without a segment form one group with a NULL segment.
    """
    return snapshots.groupBy("segment").agg(
        F.count(F.lit(1)).alias("funds"),
        F.count("dy_trailing_12m").alias("funds_with_yield"),
        F.median("dy_trailing_12m").alias("median_dy_trailing_12m"),
        F.median("pvp").alias("median_pvp"),
    )


def fund_liquidity_ranking(snapshots: DataFrame) -> DataFrame:
    """Funds ranked by mean daily traded value within their segment (1 = most liquid), ties by ticker.

    Funds without a liquidity figure are left out; funds without a segment
    are ranked together under a NULL segment.  The input holds one row per
    fund, so a segment's window is bounded by the fund universe.
    """
    w = Window.partitionBy("segment").orderBy(F.col("avg_daily_traded_value_90d_brl").desc(), F.col("ticker").asc())
    liquid = snapshots.where(F.col("avg_daily_traded_value_90d_brl").isNotNull())
    return liquid.select(
        "segment", F.row_number().over(w).alias("rank"), "ticker", "avg_daily_traded_value_90d_brl", "avg_daily_volume_90d",
    )
