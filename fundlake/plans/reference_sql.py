"""Reference SQL for the reports of :mod:`fundlake.plans.runs`.

Each constant is a standalone query, written independently of the DataFrame
code, over the lake's tables registered as views under their own names.  It
states the same result with the same run parameters and is used as a
cross-check of the Spark plans (for example with an in-process SQL engine in
tests).  Window functions here use ``ROW_NUMBER`` where the library uses
partial aggregation; the results must be equal.
"""

from __future__ import annotations

import re

# Canonical bars: newest landed row per (ticker, trade_date).
_CANON_PRICES = """
canon_prices AS (
  SELECT ticker, trade_date, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (
      PARTITION BY ticker, trade_date
      ORDER BY ingested_at DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
               close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
    FROM raw_quotes) WHERE rn = 1
)"""

_LAST_BAR = """
last_bar AS (
  SELECT ticker, trade_date, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS rn FROM canon_prices
  ) WHERE rn = 1
)"""

# Canonical distributions: ids rebuilt, newest per id.
_CANON_DISTRIBUTIONS = """
filled AS (
  SELECT COALESCE(event_id,
           ticker || ':' || strftime(ex_date, '%Y-%m-%d') || ':' || COALESCE(strftime(payment_date, '%Y-%m-%d'), '')
           || ':' || kind || ':' || printf('%.12g', amount) || ':' || COALESCE(source, 'unknown')) AS eid, *
  FROM raw_distributions
),
canon_dist AS (
  SELECT eid AS event_id, ticker, ex_date, announce_date, record_date, payment_date, amount, kind, source FROM (
    SELECT *, row_number() OVER (
      PARTITION BY eid ORDER BY ingested_at DESC, ticker DESC NULLS LAST, ex_date DESC NULLS LAST,
        announce_date DESC NULLS LAST, record_date DESC NULLS LAST, payment_date DESC NULLS LAST,
        amount DESC NULLS LAST, kind DESC NULLS LAST, source DESC NULLS LAST) AS rn
    FROM filled) WHERE rn = 1
)"""

_ROLLUP = """
rollup AS (
  SELECT ticker, ex_date, kind, SUM(amount) AS amount, MIN(announce_date) AS announce_date,
         MIN(record_date) AS record_date, MIN(payment_date) AS payment_date, MIN(source) AS source
  FROM canon_dist GROUP BY ticker, ex_date, kind
)"""

# Canonical fundamentals: vendor and regulator figures combined, vendor first.
_CANON_FUNDAMENTALS = """
v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY ticker, as_of ORDER BY ingested_at DESC, nav_per_share DESC NULLS LAST, pvp DESC NULLS LAST,
        assets_total DESC NULLS LAST, equity_total DESC NULLS LAST, num_investors DESC NULLS LAST,
        liquidity_90d DESC NULLS LAST, vacancy_physical DESC NULLS LAST, vacancy_financial DESC NULLS LAST,
        occupancy_rate DESC NULLS LAST) AS rn
    FROM raw_fundamentals) WHERE rn = 1
),
r AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY ticker, reference_month ORDER BY ingested_at DESC, cnpj DESC NULLS LAST, name DESC NULLS LAST,
        isin DESC NULLS LAST, segment DESC NULLS LAST, mandate DESC NULLS LAST, administrator DESC NULLS LAST,
        listed DESC NULLS LAST, num_investors DESC NULLS LAST, assets_total DESC NULLS LAST,
        equity_total DESC NULLS LAST, shares_outstanding DESC NULLS LAST, nav_per_share DESC NULLS LAST,
        dividend_yield_month DESC NULLS LAST, amortization_month DESC NULLS LAST,
        vacancy_physical DESC NULLS LAST, vacancy_financial DESC NULLS LAST,
        real_estate_total DESC NULLS LAST, financial_asset_total DESC NULLS LAST) AS rn
    FROM raw_filings WHERE ticker <> '') WHERE rn = 1
),
canon_fund AS (
  SELECT COALESCE(v.ticker, r.ticker) AS ticker, COALESCE(v.as_of, r.reference_month) AS as_of,
         COALESCE(v.nav_per_share, r.nav_per_share) AS nav_per_share, v.pvp AS pvp,
         COALESCE(v.assets_total, r.assets_total) AS assets_total,
         COALESCE(v.equity_total, r.equity_total) AS equity_total,
         COALESCE(v.num_investors, r.num_investors) AS num_investors, v.liquidity_90d AS liquidity_90d,
         COALESCE(v.vacancy_physical, r.vacancy_physical) AS vacancy_physical,
         COALESCE(v.vacancy_financial, r.vacancy_financial) AS vacancy_financial,
         v.occupancy_rate AS occupancy_rate
  FROM v FULL OUTER JOIN r ON v.ticker = r.ticker AND v.as_of = r.reference_month
)"""

# Golden fund record: newest vendor row, gaps filled from the newest filing.
_GOLDEN = """
fv AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY ticker ORDER BY ingested_at DESC, cnpj DESC NULLS LAST, isin DESC NULLS LAST,
        short_name DESC NULLS LAST, long_name DESC NULLS LAST, segment DESC NULLS LAST, mandate DESC NULLS LAST,
        manager DESC NULLS LAST, administrator DESC NULLS LAST, listed DESC NULLS LAST, payload DESC NULLS LAST) AS rn
    FROM raw_fund_list) WHERE rn = 1
),
fr AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY ticker ORDER BY reference_month DESC, ingested_at DESC, cnpj DESC NULLS LAST,
        name DESC NULLS LAST, isin DESC NULLS LAST, segment DESC NULLS LAST, mandate DESC NULLS LAST,
        administrator DESC NULLS LAST, listed DESC NULLS LAST) AS rn
    FROM raw_filings WHERE ticker <> '') WHERE rn = 1
),
golden AS (
  SELECT fv.ticker,
         COALESCE(NULLIF(fv.cnpj, ''), fr.cnpj) AS cnpj,
         COALESCE(NULLIF(fv.isin, ''), fr.isin) AS isin,
         COALESCE(NULLIF(fv.long_name, ''), NULLIF(fv.short_name, ''), NULLIF(fr.name, ''), fv.ticker) AS name,
         COALESCE(NULLIF(fv.segment, ''), NULLIF(fr.segment, '')) AS segment,
         COALESCE(NULLIF(fv.mandate, ''), NULLIF(fr.mandate, '')) AS mandate,
         NULLIF(fv.manager, '') AS manager,
         COALESCE(NULLIF(fv.administrator, ''), NULLIF(fr.administrator, '')) AS administrator,
         CAST(NULL AS DATE) AS ipo_date,
         COALESCE(fv.listed, fr.listed, TRUE) AS listed
  FROM fv LEFT JOIN fr ON fv.ticker = fr.ticker
)"""

DEDUPE_LATEST_SQL = """
SELECT ticker, trade_date, open, high, low, close, volume, payload, ingested_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY ticker, trade_date
    ORDER BY ingested_at DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
             close DESC NULLS LAST, volume DESC NULLS LAST, payload DESC NULLS LAST) AS rn
  FROM raw_quotes) WHERE rn = 1
"""

LATEST_PRICES_SQL = f"WITH {_CANON_PRICES}, {_LAST_BAR} SELECT * FROM last_bar"

LATEST_PRICE_SQL = f"""
WITH {_CANON_PRICES}, {_LAST_BAR}
SELECT * FROM last_bar WHERE ticker = (SELECT MIN(ticker) FROM raw_quotes)
"""

LIQUIDITY_AVERAGES_SQL = f"""
WITH {_CANON_PRICES}
SELECT ticker, AVG(volume) AS avg_daily_volume_90d, AVG(volume * close) AS avg_daily_traded_value_90d_brl
FROM canon_prices WHERE trade_date >= DATE '2026-03-02' GROUP BY ticker
"""

ANNUALIZED_VOLATILITY_SQL = f"""
WITH {_CANON_PRICES},
win AS (SELECT * FROM canon_prices WHERE trade_date >= DATE '2026-03-02'),
ret AS (
  SELECT ticker,
         close / NULLIF(LAG(close) OVER (PARTITION BY ticker ORDER BY trade_date), 0) - 1 AS r
  FROM win
)
SELECT ticker, STDDEV_SAMP(r) * SQRT(252) AS volatility_90d FROM ret GROUP BY ticker
"""

MAX_DRAWDOWN_SQL = f"""
WITH {_CANON_PRICES},
win AS (SELECT * FROM canon_prices WHERE trade_date >= DATE '2025-06-30'),
dd AS (
  SELECT ticker, close / NULLIF(MAX(close) OVER (PARTITION BY ticker ORDER BY trade_date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) - 1 AS d
  FROM win
)
SELECT ticker, MIN(d) AS max_drawdown_1y FROM dd GROUP BY ticker
"""

_SUMS = """
sums AS (
  SELECT ticker,
    SUM(amount) FILTER (WHERE ex_date BETWEEN DATE '2025-06-30' AND DATE '2026-06-30') AS sum_12m,
    SUM(amount) FILTER (WHERE ex_date BETWEEN DATE '2025-12-30' AND DATE '2026-06-30') AS sum_6m,
    SUM(amount) FILTER (WHERE ex_date BETWEEN DATE '2026-03-30' AND DATE '2026-06-30') AS sum_3m
  FROM canon_dist WHERE kind = 'dividend' GROUP BY ticker
)"""

TRAILING_YIELDS_SQL = f"""
WITH {_CANON_PRICES}, {_LAST_BAR}, {_CANON_DISTRIBUTIONS}, {_SUMS}
SELECT l.ticker, l.close AS last_close, s.sum_12m, s.sum_6m, s.sum_3m,
       s.sum_12m / NULLIF(l.close, 0) AS dy_trailing_12m,
       s.sum_6m / NULLIF(l.close, 0) AS dy_6m,
       s.sum_3m * 4 / NULLIF(l.close, 0) AS dy_forward_est
FROM last_bar l LEFT JOIN sums s ON l.ticker = s.ticker
"""

DISTRIBUTION_REGULARITY_SQL = f"""
WITH {_CANON_DISTRIBUTIONS}
SELECT ticker, CAST(COUNT(DISTINCT date_trunc('month', ex_date)) AS BIGINT) AS months_paid_12m,
       STDDEV_SAMP(amount) AS distribution_stddev_12m
FROM canon_dist
WHERE kind = 'dividend' AND ex_date BETWEEN DATE '2025-06-30' AND DATE '2026-06-30'
GROUP BY ticker
"""

LAST_DISTRIBUTION_SQL = f"""
WITH {_CANON_DISTRIBUTIONS}
SELECT ticker, amount AS last_distribution_amount, ex_date AS last_distribution_date FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker
    ORDER BY ex_date DESC, payment_date DESC NULLS LAST, amount DESC) AS rn
  FROM canon_dist WHERE kind = 'dividend') WHERE rn = 1
"""

ROLLUP_DISTRIBUTIONS_SQL = f"WITH {_CANON_DISTRIBUTIONS}, {_ROLLUP} SELECT * FROM rollup"

UPCOMING_DISTRIBUTIONS_SQL = f"""
WITH {_CANON_DISTRIBUTIONS}, {_ROLLUP}
SELECT * FROM rollup WHERE ex_date >= DATE '2026-06-30' ORDER BY ex_date, ticker, kind
"""

DISTRIBUTION_HISTORY_SQL = f"""
WITH {_CANON_DISTRIBUTIONS}, {_ROLLUP}
SELECT ticker, ex_date, kind, amount, payment_date FROM rollup
WHERE ticker = (SELECT MIN(ticker) FROM raw_distributions)
ORDER BY ex_date DESC, kind
"""

IDENTIFY_DISTRIBUTIONS_SQL = """
WITH d AS (
  SELECT *, ticker || ':' || strftime(ex_date, '%Y-%m-%d') || ':' || COALESCE(strftime(payment_date, '%Y-%m-%d'), '')
            || ':' || kind || ':' || printf('%.12g', amount) || ':' || COALESCE(source, 'unknown') AS derived_id
  FROM raw_distributions
)
SELECT ticker, ex_date, kind, amount, COALESCE(event_id, derived_id) AS event_id_filled, derived_id,
       CASE WHEN event_id IS NULL THEN NULL ELSE event_id = derived_id END AS matches
FROM d
"""

YIELD_HISTORY_SQL = f"""
WITH {_CANON_PRICES}, {_CANON_DISTRIBUTIONS},
ends AS (
  SELECT CAST(last_day(DATE '2026-06-30' - to_months(i)) AS DATE) AS d FROM range(0, 12) t(i)
),
at_end AS (
  SELECT ticker, d, close FROM (
    SELECT p.ticker, e.d, p.close, row_number() OVER (PARTITION BY p.ticker, e.d ORDER BY p.trade_date DESC) AS rn
    FROM canon_prices p JOIN ends e ON p.trade_date <= e.d) WHERE rn = 1
),
sums AS (
  SELECT c.ticker, e.d, SUM(c.amount) AS s FROM canon_dist c JOIN ends e
    ON c.ex_date <= e.d AND c.ex_date >= CAST(e.d - INTERVAL 12 MONTH AS DATE)
  WHERE c.kind = 'dividend' GROUP BY c.ticker, e.d
)
SELECT a.ticker, a.d AS month_end, a.close AS close_at, s.s AS sum_12m, s.s / NULLIF(a.close, 0) AS dy_trailing_12m
FROM at_end a LEFT JOIN sums s ON a.ticker = s.ticker AND a.d = s.d
"""

REPLAY_SNAPSHOT_AS_OF_SQL = """
WITH q AS (
  SELECT * FROM raw_quotes WHERE ingested_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' AND trade_date <= DATE '2025-12-31'
),
dq AS (
  SELECT * FROM raw_distributions WHERE ingested_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' AND ex_date <= DATE '2025-12-31'
),
canon_prices AS (
  SELECT ticker, trade_date, close FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY ingested_at DESC, open DESC NULLS LAST,
      high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST) AS rn FROM q) WHERE rn = 1
),
last_bar AS (
  SELECT ticker, trade_date, close FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS rn FROM canon_prices) WHERE rn = 1
),
filled AS (
  SELECT COALESCE(event_id,
           ticker || ':' || strftime(ex_date, '%Y-%m-%d') || ':' || COALESCE(strftime(payment_date, '%Y-%m-%d'), '')
           || ':' || kind || ':' || printf('%.12g', amount) || ':' || COALESCE(source, 'unknown')) AS eid, * FROM dq
),
canon_dist AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY eid ORDER BY ingested_at DESC, ticker DESC NULLS LAST,
      ex_date DESC NULLS LAST, announce_date DESC NULLS LAST, record_date DESC NULLS LAST, payment_date DESC NULLS LAST,
      amount DESC NULLS LAST, kind DESC NULLS LAST, source DESC NULLS LAST) AS rn FROM filled) WHERE rn = 1
),
sums AS (
  SELECT ticker, SUM(amount) AS s FROM canon_dist
  WHERE kind = 'dividend' AND ex_date BETWEEN DATE '2024-12-31' AND DATE '2025-12-31' GROUP BY ticker
),
vol AS (
  SELECT ticker, STDDEV_SAMP(r) * SQRT(252) AS v FROM (
    SELECT ticker, close / NULLIF(LAG(close) OVER (PARTITION BY ticker ORDER BY trade_date), 0) - 1 AS r
    FROM canon_prices WHERE trade_date >= DATE '2025-09-02') GROUP BY ticker
),
dd AS (
  SELECT ticker, MIN(d) AS m FROM (
    SELECT ticker, close / NULLIF(MAX(close) OVER (PARTITION BY ticker ORDER BY trade_date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) - 1 AS d
    FROM canon_prices WHERE trade_date >= DATE '2024-12-31') GROUP BY ticker
)
SELECT l.ticker, l.close AS last_close, l.trade_date AS last_close_date, s.s / NULLIF(l.close, 0) AS dy_trailing_12m,
       vol.v AS volatility_90d, dd.m AS max_drawdown_1y
FROM last_bar l LEFT JOIN sums s ON l.ticker = s.ticker LEFT JOIN vol ON l.ticker = vol.ticker
LEFT JOIN dd ON l.ticker = dd.ticker
"""

LATEST_FILING_SQL = """
SELECT ticker, cnpj, reference_month, name, isin, segment, mandate, administrator, listed, equity_total,
       nav_per_share, ingested_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY ticker ORDER BY reference_month DESC, ingested_at DESC, cnpj DESC NULLS LAST, name DESC NULLS LAST,
      isin DESC NULLS LAST, segment DESC NULLS LAST, mandate DESC NULLS LAST, administrator DESC NULLS LAST,
      listed DESC NULLS LAST, num_investors DESC NULLS LAST, assets_total DESC NULLS LAST,
      equity_total DESC NULLS LAST, shares_outstanding DESC NULLS LAST, nav_per_share DESC NULLS LAST,
      dividend_yield_month DESC NULLS LAST, amortization_month DESC NULLS LAST, vacancy_physical DESC NULLS LAST,
      vacancy_financial DESC NULLS LAST, real_estate_total DESC NULLS LAST, financial_asset_total DESC NULLS LAST) AS rn
  FROM raw_filings WHERE ticker <> '') WHERE rn = 1
"""

FUND_GOLDEN_RECORD_SQL = f"WITH {_GOLDEN} SELECT * FROM golden"

COMBINE_FUNDAMENTALS_SQL = f"WITH {_CANON_FUNDAMENTALS} SELECT * FROM canon_fund"

LATEST_FUNDAMENTALS_SQL = f"""
WITH {_CANON_FUNDAMENTALS}
SELECT * FROM canon_fund WHERE ticker = (SELECT MIN(ticker) FROM raw_fundamentals)
ORDER BY as_of DESC LIMIT 1
"""

_VALUATION = """
newest_fund AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY as_of DESC) AS rn FROM canon_fund) WHERE rn = 1
),
valuation AS (
  SELECT n.ticker, n.as_of, n.pvp AS pvp_latest, n.nav_per_share AS nav_per_share_latest,
         l.close / NULLIF(n.nav_per_share, 0) - 1 AS discount_to_nav
  FROM newest_fund n LEFT JOIN last_bar l ON n.ticker = l.ticker
)"""

LATEST_VALUATION_SQL = f"WITH {_CANON_PRICES}, {_LAST_BAR}, {_CANON_FUNDAMENTALS}, {_VALUATION} SELECT * FROM valuation"

_SNAPSHOTS = f"""
{_CANON_PRICES}, {_LAST_BAR}, {_CANON_DISTRIBUTIONS}, {_SUMS}, {_CANON_FUNDAMENTALS}, {_VALUATION}, {_GOLDEN},
liq AS (
  SELECT ticker, AVG(volume) AS avg_daily_volume_90d, AVG(volume * close) AS avg_daily_traded_value_90d_brl
  FROM canon_prices WHERE trade_date >= DATE '2026-03-02' GROUP BY ticker
),
vol AS (
  SELECT ticker, STDDEV_SAMP(r) * SQRT(252) AS volatility_90d FROM (
    SELECT ticker, close / NULLIF(LAG(close) OVER (PARTITION BY ticker ORDER BY trade_date), 0) - 1 AS r
    FROM canon_prices WHERE trade_date >= DATE '2026-03-02') GROUP BY ticker
),
dd AS (
  SELECT ticker, MIN(d) AS max_drawdown_1y FROM (
    SELECT ticker, close / NULLIF(MAX(close) OVER (PARTITION BY ticker ORDER BY trade_date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) - 1 AS d
    FROM canon_prices WHERE trade_date >= DATE '2025-06-30') GROUP BY ticker
),
reg AS (
  SELECT ticker, CAST(COUNT(DISTINCT date_trunc('month', ex_date)) AS BIGINT) AS months_paid_12m,
         STDDEV_SAMP(amount) AS distribution_stddev_12m
  FROM canon_dist WHERE kind = 'dividend' AND ex_date BETWEEN DATE '2025-06-30' AND DATE '2026-06-30' GROUP BY ticker
),
lastd AS (
  SELECT ticker, amount AS last_distribution_amount, ex_date AS last_distribution_date FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY ex_date DESC, payment_date DESC NULLS LAST, amount DESC) AS rn
    FROM canon_dist WHERE kind = 'dividend') WHERE rn = 1
),
snap AS (
  SELECT g.ticker, l.close AS last_close, l.trade_date AS last_close_date,
         s.sum_12m / NULLIF(l.close, 0) AS dy_trailing_12m, s.sum_3m * 4 / NULLIF(l.close, 0) AS dy_forward_est,
         liq.avg_daily_volume_90d, liq.avg_daily_traded_value_90d_brl, vol.volatility_90d, dd.max_drawdown_1y,
         val.pvp_latest AS pvp, s.sum_12m / NULLIF(l.close, 0) AS dy_12m, s.sum_6m / NULLIF(l.close, 0) AS dy_6m,
         s.sum_3m * 4 / NULLIF(l.close, 0) AS dy_3m_annualized, lastd.last_distribution_amount,
         lastd.last_distribution_date, reg.months_paid_12m, reg.distribution_stddev_12m, val.pvp_latest,
         val.nav_per_share_latest, val.discount_to_nav, g.segment, g.mandate,
         TIMESTAMPTZ '2026-07-01 00:00:00+00' AS updated_at
  FROM golden g
  LEFT JOIN last_bar l ON g.ticker = l.ticker LEFT JOIN sums s ON g.ticker = s.ticker
  LEFT JOIN liq ON g.ticker = liq.ticker LEFT JOIN vol ON g.ticker = vol.ticker LEFT JOIN dd ON g.ticker = dd.ticker
  LEFT JOIN valuation val ON g.ticker = val.ticker LEFT JOIN reg ON g.ticker = reg.ticker
  LEFT JOIN lastd ON g.ticker = lastd.ticker
)"""

FUND_SNAPSHOTS_SQL = f"WITH {_SNAPSHOTS} SELECT * FROM snap"

SERVING_SNAPSHOTS_SQL = f"""
WITH {_SNAPSHOTS}
SELECT ticker, last_close, strftime(last_close_date, '%Y-%m-%d') AS last_close_date, dy_trailing_12m, dy_forward_est,
       avg_daily_volume_90d, volatility_90d, max_drawdown_1y, pvp, NULLIF(segment, '') AS segment,
       NULLIF(mandate, '') AS mandate, '2026-07-01' AS updated_at
FROM snap
"""

SEGMENT_SUMMARY_SQL = f"""
WITH serving_snap AS ({SERVING_SNAPSHOTS_SQL})
SELECT segment, count(*) AS funds, count(dy_trailing_12m) AS funds_with_yield,
       median(dy_trailing_12m) AS median_dy_trailing_12m, median(pvp) AS median_pvp
FROM serving_snap GROUP BY segment
"""

FUND_LIQUIDITY_RANKING_SQL = f"""
WITH {_SNAPSHOTS}
SELECT segment,
       CAST(row_number() OVER (PARTITION BY segment ORDER BY avg_daily_traded_value_90d_brl DESC, ticker) AS INTEGER) AS rank,
       ticker, avg_daily_traded_value_90d_brl, avg_daily_volume_90d
FROM snap WHERE avg_daily_traded_value_90d_brl IS NOT NULL
"""

_SERVING_FUNDS = """
sf AS (
  SELECT ticker, NULLIF(cnpj, '') AS cnpj,
         COALESCE(NULLIF(long_name, ''), NULLIF(short_name, ''), ticker) AS name,
         NULLIF(segment, '') AS segment, NULLIF(mandate, '') AS mandate, NULLIF(manager, '') AS manager,
         NULLIF(administrator, '') AS administrator, CAST(NULL AS VARCHAR) AS ipo_date,
         CASE WHEN listed THEN 1 ELSE 0 END AS listed
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY ticker ORDER BY ingested_at DESC, cnpj DESC NULLS LAST, isin DESC NULLS LAST,
        short_name DESC NULLS LAST, long_name DESC NULLS LAST, segment DESC NULLS LAST, mandate DESC NULLS LAST,
        manager DESC NULLS LAST, administrator DESC NULLS LAST, listed DESC NULLS LAST, payload DESC NULLS LAST) AS rn
    FROM raw_fund_list) WHERE rn = 1
)"""

PROJECT_SERVING_SQL = f"WITH {_SERVING_FUNDS} SELECT * FROM sf"

LIST_FUNDS_SQL = f"""
WITH {_SERVING_FUNDS}
SELECT ticker, cnpj, name, segment, mandate, listed FROM sf ORDER BY ticker LIMIT 20
"""

SCREEN_FUNDS_SQL = f"""
WITH {_CANON_PRICES}, {_LAST_BAR}, {_CANON_DISTRIBUTIONS}, {_SUMS},
ty AS (
  SELECT l.ticker, s.sum_12m / NULLIF(l.close, 0) AS dy FROM last_bar l JOIN sums s ON l.ticker = s.ticker
  WHERE l.ticker IN (SELECT ticker FROM raw_fund_list)
)
SELECT CAST(row_number() OVER (ORDER BY dy DESC, ticker) AS INTEGER) AS rank, ticker, dy AS dy_trailing_12m
FROM ty WHERE dy >= 0.05 ORDER BY dy DESC, ticker LIMIT 10
"""

# Report name -> reference SQL.


def _changes(name: str, table: str, key: list[str], values: list[str], numbers: list[str]) -> str:
    """Keys of one release table whose rows ingested before June 2026 and all rows give different values."""
    before = re.sub(r"FROM (raw_\w+)", r"FROM (SELECT * FROM \1 WHERE ingested_at < TIMESTAMPTZ '2026-06-01 00:00:00+00')", table)
    differ = " OR ".join([f"o.{c} IS DISTINCT FROM n.{c}" for c in values] + [
        f"(o.{c} IS NULL) <> (n.{c} IS NULL) OR abs(o.{c} - n.{c}) > 1e-9 * greatest(abs(o.{c}), abs(n.{c}))" for c in numbers])
    return f"""
SELECT '{name}' AS table_name, ticker, {key[1] if len(key) > 1 else 'CAST(NULL AS DATE)'} AS day,
       {'kind' if 'kind' in key else 'CAST(NULL AS VARCHAR)'} AS kind,
       CASE WHEN o.here IS NULL THEN 'added' WHEN n.here IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM (SELECT *, 1 AS here FROM ({before})) AS o FULL JOIN (SELECT *, 1 AS here FROM ({table})) AS n USING ({', '.join(key)})
WHERE o.here IS NULL OR n.here IS NULL OR {differ}"""


RELEASE_CHANGES_SQL = " UNION ALL ".join([
    _changes("funds", PROJECT_SERVING_SQL, ["ticker"],
             ["cnpj", "name", "segment", "mandate", "manager", "administrator", "ipo_date", "listed"], []),
    _changes("prices", f"WITH {_CANON_PRICES} SELECT * FROM canon_prices", ["ticker", "trade_date"], [],
             ["open", "high", "low", "close", "volume"]),
    _changes("dividends", ROLLUP_DISTRIBUTIONS_SQL, ["ticker", "ex_date", "kind"],
             ["announce_date", "record_date", "payment_date", "source"], ["amount"]),
    _changes("fundamentals", COMBINE_FUNDAMENTALS_SQL, ["ticker", "as_of"], [],
             ["nav_per_share", "pvp", "assets_total", "equity_total", "num_investors", "liquidity_90d", "vacancy_physical",
              "vacancy_financial", "occupancy_rate"]),
])

BY_REPORT = {
    "release_changes": RELEASE_CHANGES_SQL,
    "fund_liquidity_ranking": FUND_LIQUIDITY_RANKING_SQL,
    "segment_summary": SEGMENT_SUMMARY_SQL,
    "dedupe_latest": DEDUPE_LATEST_SQL,
    "latest_prices": LATEST_PRICES_SQL,
    "latest_price": LATEST_PRICE_SQL,
    "liquidity_averages": LIQUIDITY_AVERAGES_SQL,
    "annualized_volatility": ANNUALIZED_VOLATILITY_SQL,
    "max_drawdown": MAX_DRAWDOWN_SQL,
    "trailing_yields": TRAILING_YIELDS_SQL,
    "distribution_regularity": DISTRIBUTION_REGULARITY_SQL,
    "last_distribution": LAST_DISTRIBUTION_SQL,
    "rollup_distributions": ROLLUP_DISTRIBUTIONS_SQL,
    "upcoming_distributions": UPCOMING_DISTRIBUTIONS_SQL,
    "distribution_history": DISTRIBUTION_HISTORY_SQL,
    "identify_distributions": IDENTIFY_DISTRIBUTIONS_SQL,
    "yield_history": YIELD_HISTORY_SQL,
    "replay_snapshot_as_of": REPLAY_SNAPSHOT_AS_OF_SQL,
    "latest_filing": LATEST_FILING_SQL,
    "fund_golden_record": FUND_GOLDEN_RECORD_SQL,
    "combine_fundamentals": COMBINE_FUNDAMENTALS_SQL,
    "latest_fundamentals": LATEST_FUNDAMENTALS_SQL,
    "latest_valuation": LATEST_VALUATION_SQL,
    "fund_snapshots": FUND_SNAPSHOTS_SQL,
    "serving_snapshots": SERVING_SNAPSHOTS_SQL,
    "project_serving": PROJECT_SERVING_SQL,
    "list_funds": LIST_FUNDS_SQL,
    "screen_funds": SCREEN_FUNDS_SQL,
}
