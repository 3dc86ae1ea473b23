"""Per-fund price, distribution and valuation metrics as of a day.

All price metrics come from one pass over the canonical bars: one window per
ticker ordered by trade_date gives the previous close (for returns) and the
running peak (for drawdown), and one aggregate per ticker folds the newest
bar, the liquidity means, the volatility and the drawdown together.  Date
windows are applied inside the window and aggregate expressions, so a bar
outside the window never feeds a return or a peak.  Distribution metrics are
one conditional aggregate per ticker.  Catalyst prunes every unused
expression, so a query that needs one metric computes only that one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.operators.canon import canon_distributions, canon_prices, combine_fundamentals, fund_golden_record

TRADING_DAYS_PER_YEAR = 252
LIQUIDITY_WINDOW_DAYS = 120
DRAWDOWN_WINDOW_DAYS = 365


def day(value) -> Column:
    """A date literal from a ``datetime.date`` or ISO text."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def latest_prices(raw_quotes: DataFrame, tickers: list[str] | None = None) -> DataFrame:
    """Each ticker's whole canonical bar of its last trading day, however old.

    The newest canonical bar is the greatest raw row by (trade_date,
    ingested_at, open, high, low, close, volume), so one partially
    aggregated pass over the raw rows finds it without building the whole
    canonical table first.
    """
    src = raw_quotes
    if tickers is not None:
        src = src.where(F.col("ticker").isin(*tickers))
    best = F.max(F.struct("trade_date", "ingested_at", "open", "high", "low", "close", "volume")).alias("b")
    return src.groupBy("ticker").agg(best).select(
        "ticker", "b.trade_date", "b.open", "b.high", "b.low", "b.close", "b.volume"
    )


def newest_bars(prices: DataFrame) -> DataFrame:
    """Date and close of each ticker's newest canonical bar, found by partial aggregates alone."""
    return prices.groupBy("ticker").agg(F.max(F.struct("trade_date", "close")).alias("last")).select(
        "ticker", F.col("last.trade_date").alias("last_close_date"), F.col("last.close").alias("last_close"))


def metrics_start(as_of) -> Column:
    """The first day whose bars any price metric but the newest close reads."""
    return F.date_sub(day(as_of), max(LIQUIDITY_WINDOW_DAYS, DRAWDOWN_WINDOW_DAYS))


def price_metrics(
    prices: DataFrame,
    as_of,
    liquidity_days: int = LIQUIDITY_WINDOW_DAYS,
    drawdown_days: int = DRAWDOWN_WINDOW_DAYS,
) -> DataFrame:
    """Newest bar, liquidity, volatility and drawdown per ticker from canonical bars.

    Columns: ticker, last_close, last_close_date, bars_liquidity,
    avg_daily_volume_90d, avg_daily_traded_value_90d_brl, volatility_90d,
    bars_drawdown, max_drawdown_1y.
    """
    as_of = day(as_of)
    liq_start = F.date_sub(as_of, liquidity_days)
    dd_start = F.date_sub(as_of, drawdown_days)
    w = Window.partitionBy("ticker").orderBy("trade_date")
    in_liq = F.col("trade_date") >= liq_start
    in_dd = F.col("trade_date") >= dd_start
    prev_close = F.lag("close").over(w)
    prev_date = F.lag("trade_date").over(w)
    ret = F.when(in_liq & (prev_date >= liq_start), F.try_divide(F.col("close"), prev_close) - F.lit(1.0))
    peak = F.max(F.when(in_dd, F.col("close"))).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    drawdown = F.when(in_dd, F.try_divide(F.col("close"), peak) - F.lit(1.0))
    bars = prices.select(
        "ticker", "trade_date", "close", "volume",
        in_liq.alias("in_liq"), in_dd.alias("in_dd"), ret.alias("ret"), drawdown.alias("drawdown"),
    )
    return bars.groupBy("ticker").agg(
        F.max(F.struct("trade_date", "close")).alias("last"),
        F.count_if(F.col("in_liq")).alias("bars_liquidity"),
        F.avg(F.when(F.col("in_liq"), F.col("volume"))).alias("avg_daily_volume_90d"),
        F.avg(F.when(F.col("in_liq"), F.col("volume") * F.col("close"))).alias("avg_daily_traded_value_90d_brl"),
        (F.stddev_samp("ret") * F.sqrt(F.lit(float(TRADING_DAYS_PER_YEAR)))).alias("volatility_90d"),
        F.count_if(F.col("in_dd")).alias("bars_drawdown"),
        F.min("drawdown").alias("max_drawdown_1y"),
    ).select(
        "ticker",
        F.col("last.close").alias("last_close"),
        F.col("last.trade_date").alias("last_close_date"),
        "bars_liquidity", "avg_daily_volume_90d", "avg_daily_traded_value_90d_brl", "volatility_90d",
        "bars_drawdown", "max_drawdown_1y",
    )


def liquidity_averages(prices: DataFrame, as_of, window_days: int = LIQUIDITY_WINDOW_DAYS) -> DataFrame:
    """Mean daily volume and mean traded value (volume x close) over the recent window."""
    recent = prices.where(F.col("trade_date") >= F.date_sub(day(as_of), window_days))
    m = price_metrics(recent, as_of, liquidity_days=window_days)
    return m.where(F.col("bars_liquidity") > 0).select("ticker", "avg_daily_volume_90d", "avg_daily_traded_value_90d_brl")


def annualized_volatility(prices: DataFrame, as_of, window_days: int = LIQUIDITY_WINDOW_DAYS) -> DataFrame:
    """Sample deviation of daily simple returns inside the window, times sqrt(252)."""
    recent = prices.where(F.col("trade_date") >= F.date_sub(day(as_of), window_days))
    m = price_metrics(recent, as_of, liquidity_days=window_days)
    return m.where(F.col("bars_liquidity") > 0).select("ticker", "volatility_90d")


def max_drawdown(prices: DataFrame, as_of, window_days: int = DRAWDOWN_WINDOW_DAYS) -> DataFrame:
    """Worst fall from the running peak close inside the window (0 or negative)."""
    recent = prices.where(F.col("trade_date") >= F.date_sub(day(as_of), window_days))
    m = price_metrics(recent, as_of, drawdown_days=window_days)
    return m.where(F.col("bars_drawdown") > 0).select("ticker", "max_drawdown_1y")


def distribution_metrics(distributions: DataFrame, as_of) -> DataFrame:
    """Dividend sums, regularity and newest dividend per ticker from canonical events.

    ``sum_Nm`` adds dividend-kind amounts with as_of minus N months <= ex_date
    <= as_of and is NULL when nothing matches.  Amortizations and rights never
    count; the newest dividend may lie after as_of.
    """
    as_of = day(as_of)
    dividend = F.col("kind") == "dividend"

    def since(months: int) -> Column:
        return dividend & F.col("ex_date").between(F.add_months(as_of, -months), as_of)

    in12 = since(12)
    return distributions.groupBy("ticker").agg(
        F.sum(F.when(in12, F.col("amount_per_share"))).alias("sum_12m"),
        F.sum(F.when(since(6), F.col("amount_per_share"))).alias("sum_6m"),
        F.sum(F.when(since(3), F.col("amount_per_share"))).alias("sum_3m"),
        F.count_if(in12).alias("events_12m"),
        F.collect_set(F.when(in12, F.trunc("ex_date", "month"))).alias("months_12m"),
        F.stddev_samp(F.when(in12, F.col("amount_per_share"))).alias("distribution_stddev_12m"),
        F.max(F.when(dividend, F.struct("ex_date", "payment_date", "amount_per_share"))).alias("last"),
    ).select(
        "ticker", "sum_12m", "sum_6m", "sum_3m", "events_12m",
        F.when(F.col("events_12m") > 0, F.size("months_12m").cast("bigint")).alias("months_paid_12m"),
        "distribution_stddev_12m",
        F.col("last.amount_per_share").alias("last_distribution_amount"),
        F.col("last.ex_date").alias("last_distribution_date"),
    )


def yields(sums: DataFrame, last_close: Column) -> list[Column]:
    """Trailing, six-month and forward yields from dividend sums and the last close."""
    return [
        F.try_divide(F.col("sum_12m"), last_close).alias("dy_trailing_12m"),
        F.try_divide(F.col("sum_6m"), last_close).alias("dy_6m"),
        F.try_divide(F.col("sum_3m") * F.lit(4.0), last_close).alias("dy_forward_est"),
    ]


def trailing_yields(raw_quotes: DataFrame, raw_distributions: DataFrame, as_of) -> DataFrame:
    """Dividend sums over 12, 6 and 3 months and the yields they give against the last close.

    One row per ticker with a canonical price.
    """
    last = latest_prices(raw_quotes).select("ticker", F.col("close").alias("last_close"))
    sums = distribution_metrics(canon_distributions(raw_distributions), as_of).select("ticker", "sum_12m", "sum_6m", "sum_3m")
    j = last.join(sums, "ticker", "left")
    return j.select("ticker", "last_close", "sum_12m", "sum_6m", "sum_3m", *yields(j, F.col("last_close")))


def distribution_regularity(raw_distributions: DataFrame, as_of) -> DataFrame:
    """Distinct months with a dividend and the sample deviation of amounts over twelve months."""
    m = distribution_metrics(canon_distributions(raw_distributions), as_of)
    return m.where(F.col("events_12m") > 0).select("ticker", "months_paid_12m", "distribution_stddev_12m")


def last_distribution(raw_distributions: DataFrame) -> DataFrame:
    """The newest dividend per ticker by ex_date, payment_date (NULL last), amount."""
    d = canon_distributions(raw_distributions).where(F.col("kind") == "dividend")
    best = F.max(F.struct("ex_date", "payment_date", "amount_per_share")).alias("b")
    return d.groupBy("ticker").agg(best).select(
        "ticker",
        F.col("b.amount_per_share").alias("last_distribution_amount"),
        F.col("b.ex_date").alias("last_distribution_date"),
    )


def newest_fundamentals(fundamentals: DataFrame) -> DataFrame:
    """The canonical fundamentals row with the greatest as_of per ticker, whatever its values."""
    cols = [c for c in fundamentals.columns if c not in ("ticker", "as_of")]
    best = F.max(F.struct("as_of", *cols)).alias("b")
    return fundamentals.groupBy("ticker").agg(best).select("ticker", "b.*")


def valuation(fundamentals: DataFrame, last_prices: DataFrame) -> DataFrame:
    """Newest pvp and NAV per ticker and the last close's premium (+) or discount (-) to NAV."""
    newest = newest_fundamentals(fundamentals).select(
        "ticker", "as_of", F.col("pvp").alias("pvp_latest"), F.col("nav_per_share").alias("nav_per_share_latest")
    )
    j = newest.join(last_prices.select("ticker", F.col("close").alias("last_close")), "ticker", "left")
    return j.select(
        "ticker", "as_of", "pvp_latest", "nav_per_share_latest",
        (F.try_divide(F.col("last_close"), F.col("nav_per_share_latest")) - F.lit(1.0)).alias("discount_to_nav"),
    )


def latest_valuation(raw_fundamentals: DataFrame, raw_filings: DataFrame, raw_quotes: DataFrame) -> DataFrame:
    """Valuation from the canonical fundamentals and the newest canonical close."""
    return valuation(combine_fundamentals(raw_fundamentals, raw_filings), latest_prices(raw_quotes))


SNAPSHOT_COLUMNS = [
    "ticker", "last_close", "last_close_date", "dy_trailing_12m", "dy_forward_est",
    "avg_daily_volume_90d", "avg_daily_traded_value_90d_brl", "volatility_90d", "max_drawdown_1y",
    "pvp", "dy_12m", "dy_6m", "dy_3m_annualized", "last_distribution_amount",
    "last_distribution_date", "months_paid_12m", "distribution_stddev_12m", "pvp_latest",
    "nav_per_share_latest", "discount_to_nav", "segment", "mandate", "updated_at",
]


def fund_snapshots(
    funds: DataFrame,
    prices: DataFrame,
    distributions: DataFrame,
    fundamentals: DataFrame,
    as_of,
    run_ts,
    newest: DataFrame | None = None,
) -> DataFrame:
    """One metrics row per canonical fund; a fund without data keeps NULL metrics.

    ``funds``, ``prices``, ``distributions`` and ``fundamentals`` are the four
    canonical tables.  ``prices`` may lack bars before :func:`metrics_start` when
    ``newest`` gives each fund's newest bar as :func:`newest_bars` does; older bars are
    never sorted either way.  Every part is a per-ticker aggregate, so the joins are
    between tables the size of the fund universe and are left to adaptive
    execution (broadcast when the runtime size allows it, else sort-merge).
    """
    pm = price_metrics(prices.where(F.col("trade_date") >= metrics_start(as_of)), as_of).drop("last_close", "last_close_date")
    dm = distribution_metrics(distributions, as_of)
    valued = newest_fundamentals(fundamentals).select(
        "ticker", F.col("pvp").alias("pvp_latest"), F.col("nav_per_share").alias("nav_per_share_latest")
    )
    j = (
        funds.select("ticker", "segment", "mandate")
        .join(newest_bars(prices) if newest is None else newest, "ticker", "left")
        .join(pm, "ticker", "left")
        .join(dm, "ticker", "left")
        .join(valued, "ticker", "left")
    )
    lc = F.col("last_close")
    dy12 = F.try_divide(F.col("sum_12m"), lc)
    dy6 = F.try_divide(F.col("sum_6m"), lc)
    dy3 = F.try_divide(F.col("sum_3m") * F.lit(4.0), lc)
    return j.select(
        "ticker", "last_close", "last_close_date",
        dy12.alias("dy_trailing_12m"), dy3.alias("dy_forward_est"),
        "avg_daily_volume_90d", "avg_daily_traded_value_90d_brl", "volatility_90d", "max_drawdown_1y",
        F.col("pvp_latest").alias("pvp"),
        dy12.alias("dy_12m"), dy6.alias("dy_6m"), dy3.alias("dy_3m_annualized"),
        "last_distribution_amount", "last_distribution_date", "months_paid_12m", "distribution_stddev_12m",
        "pvp_latest", "nav_per_share_latest",
        (F.try_divide(lc, F.col("nav_per_share_latest")) - F.lit(1.0)).alias("discount_to_nav"),
        "segment", "mandate",
        F.lit(run_ts).cast("timestamp").alias("updated_at"),
    )


def fund_snapshots_from_raw(
    raw_fund_list: DataFrame,
    raw_filings: DataFrame,
    raw_quotes: DataFrame,
    raw_distributions: DataFrame,
    raw_fundamentals: DataFrame,
    as_of,
    run_ts,
) -> DataFrame:
    """Snapshots over canonical tables rebuilt from the raw tables; of the bars only recent ones are rebuilt."""
    return fund_snapshots(
        fund_golden_record(raw_fund_list, raw_filings),
        canon_prices(raw_quotes.where(F.col("trade_date") >= metrics_start(as_of))),
        canon_distributions(raw_distributions),
        combine_fundamentals(raw_fundamentals, raw_filings),
        as_of,
        run_ts,
        latest_prices(raw_quotes).select("ticker", F.col("trade_date").alias("last_close_date"), F.col("close").alias("last_close")),
    )


def month_ends(as_of, months: int = 12) -> Column:
    """The last days of the ``months`` calendar months ending with as_of's month, ascending."""
    as_of = day(as_of)
    return F.transform(F.sequence(F.lit(months - 1), F.lit(0), F.lit(-1)), lambda i: F.last_day(F.add_months(as_of, -i)))


def yield_history(prices: DataFrame, distributions: DataFrame, as_of, months: int = 12) -> DataFrame:
    """Trailing twelve-month yield of every fund at each of the last ``months`` month ends.

    The close at a month end d is that of the newest bar on or before d: each
    canonical bar is valid from its date until the next bar, so it is
    expanded to the month ends inside that span (at most ``months`` rows per
    ticker in all).  Each dividend is expanded to the month ends whose
    twelve-month window holds it (at most thirteen), then summed per
    (ticker, month end).  Neither step pairs rows with each other.
    """
    ends = month_ends(as_of, months)
    w = Window.partitionBy("ticker").orderBy("trade_date")
    bars = prices.select("ticker", "trade_date", "close", F.lead("trade_date").over(w).alias("next_date"))
    closes = bars.select(
        "ticker", "close",
        F.explode(F.filter(ends, lambda d: (d >= F.col("trade_date")) & (F.col("next_date").isNull() | (d < F.col("next_date"))))).alias("month_end"),
    )
    divs = distributions.where(F.col("kind") == "dividend").select(
        "ticker", "amount_per_share",
        F.explode(F.filter(ends, lambda d: (F.col("ex_date") <= d) & (F.add_months(d, -12) <= F.col("ex_date")))).alias("month_end"),
    )
    sums = divs.groupBy("ticker", "month_end").agg(F.sum("amount_per_share").alias("sum_12m"))
    j = closes.join(sums, ["ticker", "month_end"], "left")
    return j.select(
        "ticker", "month_end", F.col("close").alias("close_at"), "sum_12m",
        F.try_divide(F.col("sum_12m"), F.col("close")).alias("dy_trailing_12m"),
    )


def known_by(raw: DataFrame, as_of) -> DataFrame:
    """Raw rows landed no later than the end of the day ``as_of`` (UTC)."""
    as_of = day(as_of)
    end = F.to_timestamp(F.date_add(as_of, 1))
    return raw.where(F.col("ingested_at") < end)


def replay_snapshot_as_of(raw_quotes: DataFrame, raw_distributions: DataFrame, as_of) -> DataFrame:
    """Key metrics as they stood on a past day, from data known and dated by then."""
    as_of_c = day(as_of)
    quotes = known_by(raw_quotes, as_of).where(F.col("trade_date") <= as_of_c)
    dists = known_by(raw_distributions, as_of).where(F.col("ex_date") <= as_of_c)
    pm = price_metrics(canon_prices(quotes), as_of)
    dm = distribution_metrics(canon_distributions(dists), as_of).select("ticker", "sum_12m")
    j = pm.join(dm, "ticker", "left")
    return j.select(
        "ticker", "last_close", "last_close_date",
        F.try_divide(F.col("sum_12m"), F.col("last_close")).alias("dy_trailing_12m"),
        F.when(F.col("bars_liquidity") > 0, F.col("volatility_90d")).alias("volatility_90d"),
        F.when(F.col("bars_drawdown") > 0, F.col("max_drawdown_1y")).alias("max_drawdown_1y"),
    )
