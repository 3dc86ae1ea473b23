"""Reference SQL for the input scans, filters, universe and dataset reports of :mod:`fundlake.plans.runs`.

Like :mod:`fundlake.plans.reference_sql`, each constant is a standalone query
over the lake's tables registered as views under their own names, written
independently of the DataFrame code and used as a cross-check in tests.  The
SQL dialect is DuckDB's: JSON paths for the vendor responses, hex text for the
byte positions of exchange records.  Landing reports are compared without
their payload column, whose content is free.
"""

from __future__ import annotations

from fundlake.plans.reference_sql import _CANON_DISTRIBUTIONS, _CANON_FUNDAMENTALS, _CANON_PRICES, _GOLDEN, _ROLLUP


def _trim(x: str) -> str:
    """Leading and trailing white space removed."""
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _valid(x: str) -> str:
    """Four ASCII letters then two digits."""
    return f"COALESCE(regexp_full_match({x}, '[A-Z]{{4}}[0-9]{{2}}'), FALSE)"


def _vendor_segment(s: str) -> str:
    """Vendor sector text (already trimmed and lower-cased) to segment."""
    def any_of(*words: str) -> str:
        return " OR ".join(f"contains({s}, '{w}')" for w in words)

    return f"""CASE WHEN {s} IS NULL OR {s} = '' THEN 'other'
      WHEN {any_of('log', 'industrial')} THEN 'logistic'
      WHEN {any_of('lajes', 'office', 'corp')} THEN 'office'
      WHEN {any_of('shop', 'retail', 'varejo')} THEN 'retail'
      WHEN {any_of('papel', 'paper', 'cri', 'recebív')} THEN 'paper'
      WHEN {any_of('híbrid', 'hibrid', 'hybrid', 'diversif')} THEN 'hybrid'
      WHEN {any_of('fundo de fund', 'fof')} THEN 'fof'
      WHEN {any_of('residen')} THEN 'residential'
      WHEN {any_of('saúde', 'saude', 'health', 'hospital')} THEN 'healthcare'
      ELSE 'other' END"""


def _vendor_date(x: str) -> str:
    """yyyy-MM-dd or dd/MM/yyyy when a real day, or an RFC 3339 instant's UTC day; else NULL."""
    t = _trim(x)
    return f"""CASE
      WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({t} AS DATE)
      WHEN regexp_full_match({t}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN CAST(try_strptime({t}, '%d/%m/%Y') AS DATE)
      WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[Tt][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?([Zz]|[+-][0-9]{{2}}:[0-9]{{2}})')
        THEN CAST(timezone('UTC', TRY_CAST(upper({t}) AS TIMESTAMPTZ)) AS DATE)
    END"""


CLEAN_IDENTIFIERS_SQL = f"""
WITH t AS (SELECT response_id, upper({_trim('ticker')}) AS c FROM quote_responses)
SELECT response_id, c AS ticker_clean, {_valid('c')} AS ticker_valid FROM t
"""

BRIDGE_ISIN_TO_TICKER_SQL = f"""
WITH d AS (SELECT DISTINCT isin FROM raw_filings),
u AS (SELECT isin, upper({_trim("COALESCE(isin, '')")}) AS x FROM d)
SELECT isin, CASE WHEN regexp_full_match(x, 'BR[A-Z]{{4}}CTF[0-9]+') THEN substr(x, 3, 4) || '11' ELSE '' END AS isin_ticker
FROM u
"""

# Vendor list pages: one row per element of stocks, with its 0-based position.
_LIST_ELEMENTS = f"""
elements AS (
  SELECT response_id, page, ingested_at, CAST(g.i AS INTEGER) AS position,
         json_extract(body, '$.stocks[' || g.i || ']') AS s
  FROM fund_list_responses,
       range(COALESCE(CASE WHEN json_type(body, '$.stocks') = 'ARRAY' THEN CAST(json_array_length(body, '$.stocks') AS BIGINT) END, 0)) AS g(i)
),
listed_rows AS (
  SELECT response_id, page, ingested_at, position, upper({_trim("json_extract_string(s, '$.stock')")}) AS ticker,
         json_extract_string(s, '$.longName') AS long_name, json_extract_string(s, '$.name') AS short_name,
         json_extract_string(s, '$.sector') AS sector
  FROM elements
),
scanned AS (
  SELECT response_id, page, ingested_at, position, ticker,
         CASE WHEN long_name IS NOT NULL AND long_name <> '' THEN long_name ELSE short_name END AS name,
         {_vendor_segment(f"lower({_trim('sector')})")} AS segment
  FROM listed_rows WHERE {_valid('ticker')}
),
fund_rows AS (
  SELECT *, CASE WHEN segment IN ('paper', 'fof', 'hybrid') THEN segment ELSE 'brick' END AS mandate FROM scanned
)"""

SCAN_FUND_LIST_SQL = f"""
WITH {_LIST_ELEMENTS}
SELECT response_id, position, ticker, name, segment, mandate, TRUE AS listed, ingested_at FROM fund_rows
"""

CLASSIFY_VENDOR_FUNDS_SQL = f"""
WITH {_LIST_ELEMENTS},
sectors AS (SELECT DISTINCT sector FROM listed_rows),
labelled AS (SELECT sector, {_vendor_segment(f"lower({_trim('sector')})")} AS segment FROM sectors)
SELECT sector, segment, CASE WHEN segment IN ('paper', 'fof', 'hybrid') THEN segment ELSE 'brick' END AS mandate
FROM labelled
"""

# Detail responses with a valid requested ticker.
_RESPONSES = f"""
responses AS (
  SELECT response_id, module, body, ingested_at, upper({_trim('ticker')}) AS t FROM quote_responses
),
valid_responses AS (SELECT * FROM responses WHERE {_valid('t')})"""


def _num(path: str, cast: str = "DOUBLE") -> str:
    return f"TRY_CAST(json_extract_string(bar, '{path}') AS {cast})"


_HISTORY_BARS = f"""
{_RESPONSES},
arrays AS (
  SELECT response_id, ingested_at, t, json_extract(body, '$.results[0].historicalDataPrice') AS bars
  FROM valid_responses WHERE module = 'history'
),
bars AS (
  SELECT response_id, ingested_at, t, json_extract(bars, '$[' || g.i || ']') AS bar
  FROM arrays, range(CASE WHEN json_type(bars) = 'ARRAY' THEN CAST(json_array_length(bars) AS BIGINT) ELSE 0 END) AS g(i)
)"""

_BAR_VALUES = f"""CAST(timezone('UTC', to_timestamp({_num('$.date')})) AS DATE) AS trade_date,
       COALESCE({_num('$.open')}, 0) AS open, COALESCE({_num('$.high')}, 0) AS high,
       COALESCE({_num('$.low')}, 0) AS low, COALESCE({_num('$.close')}, 0) AS close,
       COALESCE(CAST({_num('$.volume')} AS BIGINT), 0) AS volume"""

_BATCH = f"""
{_HISTORY_BARS},
batch AS (SELECT t AS ticker, {_BAR_VALUES}, ingested_at FROM bars)"""

SCAN_PRICE_HISTORY_SQL = f"WITH {_HISTORY_BARS} SELECT response_id, t AS ticker, {_BAR_VALUES}, ingested_at FROM bars"

SCAN_FUNDAMENTALS_SQL = f"""
WITH {_RESPONSES},
res AS (
  SELECT response_id, ingested_at, t, json_extract(body, '$.results') AS results
  FROM valid_responses WHERE module = 'fundamentals'
),
nonempty AS (SELECT * FROM res WHERE json_type(results) = 'ARRAY' AND json_array_length(results) > 0)
SELECT response_id, t AS ticker, CAST(timezone('UTC', ingested_at) AS DATE) AS as_of,
       NULLIF(TRY_CAST(json_extract_string(results, '$[0].defaultKeyStatistics.bookValue') AS DOUBLE), 0) AS nav_per_share,
       NULLIF(TRY_CAST(json_extract_string(results, '$[0].defaultKeyStatistics.priceToBook') AS DOUBLE), 0) AS pvp,
       NULLIF(TRY_CAST(json_extract_string(results, '$[0].financialData.totalAssets') AS DOUBLE), 0) AS assets_total,
       ingested_at
FROM nonempty
"""

_CASH_DIVIDENDS = f"""
{_RESPONSES},
lists AS (
  SELECT response_id, ingested_at, t, json_extract(body, '$.results[0].dividendsData.cashDividends') AS events
  FROM valid_responses WHERE module = 'dividends'
),
events AS (
  SELECT response_id, ingested_at, t, json_extract(events, '$[' || g.i || ']') AS e
  FROM lists, range(CASE WHEN json_type(events) = 'ARRAY' THEN CAST(json_array_length(events) AS BIGINT) ELSE 0 END) AS g(i)
)"""

SCAN_DISTRIBUTIONS_SQL = f"""
WITH {_CASH_DIVIDENDS},
typed AS (
  SELECT response_id, ingested_at, t AS ticker,
         {_vendor_date("json_extract_string(e, '$.lastDatePrior')")} AS ex_date,
         {_vendor_date("json_extract_string(e, '$.approvedOn')")} AS announce_date,
         {_vendor_date("json_extract_string(e, '$.recordDate')")} AS record_date,
         {_vendor_date("json_extract_string(e, '$.paymentDate')")} AS payment_date,
         TRY_CAST(json_extract_string(e, '$.rate') AS DOUBLE) AS amount,
         CASE WHEN upper({_trim("json_extract_string(e, '$.label')")}) IN ('AMORTIZATION', 'AMORTIZACAO', 'AMORTIZAÇÃO') THEN 'amortization'
              WHEN upper({_trim("json_extract_string(e, '$.label')")}) IN ('RIGHTS', 'SUBSCRICAO', 'SUBSCRIÇÃO') THEN 'rights'
              ELSE 'dividend' END AS kind
  FROM events
)
SELECT response_id,
       ticker || ':' || strftime(ex_date, '%Y-%m-%d') || ':' || COALESCE(strftime(payment_date, '%Y-%m-%d'), '')
         || ':' || kind || ':' || printf('%.12g', amount) || ':brapi' AS event_id,
       ticker, ex_date, announce_date, record_date, payment_date, amount, kind, 'brapi' AS source, ingested_at
FROM typed WHERE ex_date IS NOT NULL
"""

CLEAN_DATES_SQL = f"""
WITH {_CASH_DIVIDENDS},
texts AS (
  SELECT json_extract_string(e, '$.lastDatePrior') AS text FROM events
  UNION SELECT json_extract_string(e, '$.approvedOn') FROM events
  UNION SELECT json_extract_string(e, '$.paymentDate') FROM events
  UNION SELECT json_extract_string(e, '$.recordDate') FROM events
)
SELECT text, {_vendor_date('text')} AS parsed FROM texts WHERE text IS NOT NULL
"""

# -- exchange fixed-width records (byte positions read from the hex text) ----


def _hex(first: int, last: int) -> str:
    return f"substr(h, {2 * first - 1}, {2 * (last - first + 1)})"


_DIGITS = "'(3[0-9])+'"
_BLANK = "'(20)+'"


def _field_ok(first: int, last: int) -> str:
    return f"(regexp_full_match({_hex(first, last)}, {_BLANK}) OR regexp_full_match({_hex(first, last)}, {_DIGITS}))"


def _field_value(first: int, last: int, scale: str = "") -> str:
    x = _hex(first, last)
    value = f"CAST(decode(unhex({x})) AS BIGINT)"
    return f"CASE WHEN regexp_full_match({x}, {_BLANK}) THEN 0 ELSE {value}{scale} END"


_EXCHANGE_RECORDS = f"""
lines AS (SELECT line_id, file_name, octet_length(line) AS n, hex(line) AS h FROM exchange_lines),
quote_records AS (SELECT * FROM lines WHERE substr(h, 1, 4) = '3031'),
checked AS (
  SELECT *,
         n >= 188 AS long_enough,
         regexp_full_match({_hex(13, 24)}, '(20)*(4[1-9A-F]|5[0-9A]){{4}}(3[0-9]){{2}}(20)*') AS fund_ticker,
         CASE WHEN regexp_full_match({_hex(3, 10)}, '(3[0-9]){{8}}')
              THEN CAST(try_strptime(decode(unhex({_hex(3, 10)})), '%Y%m%d') AS DATE) END AS day,
         {_field_ok(57, 69)} AND {_field_ok(70, 82)} AND {_field_ok(83, 95)} AND {_field_ok(109, 121)}
           AND {_field_ok(153, 170)} AS numbers_ok
  FROM quote_records
),
verdicts AS (
  SELECT *, CASE WHEN NOT long_enough THEN 'short_record'
                 WHEN NOT fund_ticker THEN 'skip'
                 WHEN day IS NULL THEN 'bad_date'
                 WHEN NOT numbers_ok THEN 'bad_number' END AS reason
  FROM checked
),
exchange_bars AS (
  SELECT line_id, file_name, trim(decode(unhex({_hex(13, 24)}))) AS ticker, day AS trade_date,
         {_field_value(57, 69, ' / 100.0')} AS open, {_field_value(70, 82, ' / 100.0')} AS high,
         {_field_value(83, 95, ' / 100.0')} AS low, {_field_value(109, 121, ' / 100.0')} AS close,
         {_field_value(153, 170)} AS volume
  FROM verdicts WHERE reason IS NULL
)"""

SCAN_FIXED_WIDTH_QUOTES_SQL = f"WITH {_EXCHANGE_RECORDS} SELECT * FROM exchange_bars"

QUARANTINE_REJECTS_SQL = f"""
WITH {_EXCHANGE_RECORDS}
SELECT line_id, file_name, reason AS reject_reason FROM verdicts WHERE reason IS DISTINCT FROM 'skip'
"""

RECONCILE_EXCHANGE_PRICES_SQL = f"""
WITH {_CANON_PRICES}, {_EXCHANGE_RECORDS},
newest_line AS (
  SELECT ticker, trade_date, close FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY line_id DESC) AS rn FROM exchange_bars
  ) WHERE rn = 1
)
SELECT p.ticker, p.trade_date, p.close AS vendor_close, x.close AS exchange_close,
       abs(p.close - x.close) AS abs_diff, abs(p.close - x.close) <= 0.01 AS agrees
FROM canon_prices p JOIN newest_line x ON p.ticker = x.ticker AND p.trade_date = x.trade_date
"""

# -- filters -----------------------------------------------------------------

FILTER_PRICE_WINDOW_SQL = """
SELECT * FROM raw_quotes
WHERE ticker IN (SELECT ticker FROM raw_fund_list) AND trade_date BETWEEN DATE '2024-06-30' AND DATE '2026-06-30'
"""

FILTER_REFERENCE_MONTH_SQL = """
SELECT cnpj, ticker, reference_month, equity_total, ingested_at FROM raw_filings
WHERE reference_month >= DATE '2025-06-01' AND reference_month < DATE '2025-07-01'
"""

EVOLVE_SCHEMA_SQL = """
SELECT *, CAST(NULL AS VARCHAR) AS currency, CAST(NULL AS DOUBLE) AS dividend_yield FROM raw_fundamentals
"""

# -- universe ----------------------------------------------------------------

_UNIVERSE = f"""
{_LIST_ELEMENTS},
latest_crawl AS (
  SELECT * FROM fund_rows
  WHERE CAST(timezone('UTC', ingested_at) AS DATE) = (SELECT max(CAST(timezone('UTC', ingested_at) AS DATE)) FROM fund_list_responses)
),
vendor AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY page DESC, position DESC, ingested_at DESC, response_id DESC) AS rn
    FROM latest_crawl) WHERE rn = 1
),
regulator AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY reference_month DESC, cnpj ASC, ingested_at DESC) AS rn
    FROM raw_filings WHERE year(reference_month) = 2025 AND listed AND ticker <> '') WHERE rn = 1
),
joined AS (
  SELECT v.ticker,
         CASE WHEN v.name IS NULL OR v.name = '' OR v.name = v.ticker THEN r.name ELSE v.name END AS name,
         r.cnpj, r.isin,
         CASE WHEN v.segment = '' OR v.segment = 'other' THEN r.segment ELSE v.segment END AS segment,
         CASE WHEN v.mandate = '' THEN r.mandate ELSE v.mandate END AS mandate,
         r.administrator, TRUE AS listed
  FROM vendor v JOIN regulator r ON v.ticker = r.ticker
),
fallback AS (
  SELECT ticker, name, cnpj, isin, segment, mandate, administrator, TRUE AS listed FROM regulator
),
universe AS (
  SELECT * FROM joined WHERE EXISTS (SELECT 1 FROM vendor)
  UNION ALL SELECT * FROM fallback WHERE NOT EXISTS (SELECT 1 FROM vendor)
)"""

BUILD_UNIVERSE_SQL = f"WITH {_UNIVERSE} SELECT * FROM universe"

UNIVERSE_STATS_SQL = f"""
WITH {_UNIVERSE},
c AS (
  SELECT (SELECT count(*) FROM vendor) AS brapi_count,
         (SELECT count(*) FROM regulator) AS cvm_b3_with_ticker,
         (SELECT count(*) FROM vendor v JOIN regulator r ON v.ticker = r.ticker) AS matched
)
SELECT brapi_count, cvm_b3_with_ticker,
       CASE WHEN brapi_count = 0 THEN cvm_b3_with_ticker ELSE matched END AS intersection,
       CASE WHEN brapi_count = 0 THEN 0 ELSE brapi_count - matched END AS brapi_dropped,
       brapi_count = 0 AS fallback_to_cvm
FROM c
"""

COVERAGE_REPORT_SQL = f"""
WITH {_LIST_ELEMENTS},
vendor AS (
  SELECT DISTINCT ticker FROM fund_rows
  WHERE CAST(timezone('UTC', ingested_at) AS DATE) = (SELECT max(CAST(timezone('UTC', ingested_at) AS DATE)) FROM fund_list_responses)
),
filings AS (SELECT * FROM raw_filings WHERE year(reference_month) = 2025),
listed_cnpj AS (
  SELECT cnpj, ticker FROM (
    SELECT cnpj, ticker, row_number() OVER (PARTITION BY cnpj ORDER BY reference_month DESC, ingested_at DESC) AS rn
    FROM filings WHERE listed) WHERE rn = 1
),
listed_tickers AS (SELECT DISTINCT ticker FROM listed_cnpj WHERE ticker <> '')
SELECT (SELECT count(DISTINCT cnpj) FROM filings) AS cvm_total_cnpjs,
       (SELECT count(*) FROM listed_cnpj) AS cvm_b3_listed,
       (SELECT count(*) FROM listed_cnpj WHERE ticker <> '') AS cvm_b3_listed_with_ticker,
       (SELECT count(*) FROM listed_cnpj WHERE ticker = '') AS cvm_no_ticker_from_isin,
       (SELECT count(*) FROM vendor) AS brapi_total,
       (SELECT count(*) FROM vendor WHERE ticker IN (SELECT ticker FROM listed_tickers)) AS brapi_matched,
       (SELECT count(*) FROM vendor WHERE ticker NOT IN (SELECT ticker FROM listed_tickers)) AS brapi_orphans,
       (SELECT count(*) FROM listed_tickers WHERE ticker NOT IN (SELECT ticker FROM vendor)) AS cvm_missing_from_brapi
"""

# -- dataset reports ---------------------------------------------------------

# Serving row counts; dividends are the (ticker, ex_date, kind) keys of the canonical events.
_SERVING_COUNTS = f"""
{_CANON_DISTRIBUTIONS},
serving_counts AS (
  SELECT 'funds' AS table_name, CAST(count(DISTINCT ticker) AS BIGINT) AS row_count FROM raw_fund_list
  UNION ALL SELECT 'prices', count(*) FROM (SELECT DISTINCT ticker, trade_date FROM raw_quotes)
  UNION ALL SELECT 'dividends', count(*) FROM (SELECT DISTINCT ticker, ex_date, kind FROM canon_dist)
  UNION ALL SELECT 'fundamentals', count(*) FROM (
    SELECT ticker, as_of FROM raw_fundamentals UNION SELECT ticker, reference_month FROM raw_filings WHERE ticker <> '')
  UNION ALL SELECT 'fund_snapshots', count(DISTINCT ticker) FROM raw_fund_list
  UNION ALL SELECT 'data_sources', 2
  UNION ALL SELECT 'calendar_events', 0
)"""

EXPORT_SERVING_SQL = f"WITH {_SERVING_COUNTS} SELECT * FROM serving_counts"

DATASET_MANIFEST_SQL = f"""
WITH {_SERVING_COUNTS},
fundamental_days AS (
  SELECT as_of AS d FROM raw_fundamentals UNION ALL SELECT reference_month FROM raw_filings WHERE ticker <> ''
)
SELECT '2026-06-30' AS version, 'r-20260630' AS run_id, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS generated_at,
       (SELECT row_count FROM serving_counts WHERE table_name = 'funds') AS funds,
       (SELECT row_count FROM serving_counts WHERE table_name = 'prices') AS prices,
       (SELECT row_count FROM serving_counts WHERE table_name = 'dividends') AS dividends,
       (SELECT row_count FROM serving_counts WHERE table_name = 'fundamentals') AS fundamentals,
       (SELECT row_count FROM serving_counts WHERE table_name = 'fund_snapshots') AS fund_snapshots,
       (SELECT min(trade_date) FROM raw_quotes) AS prices_from,
       (SELECT max(trade_date) FROM raw_quotes) AS prices_to,
       (SELECT max(ex_date) FROM canon_dist) AS dividends_to,
       (SELECT max(d) FROM fundamental_days) AS fundamentals_to
"""

_GATE = """
gate_inputs AS (
  SELECT (SELECT count(DISTINCT ticker) FROM raw_fund_list) AS fund_count,
         (SELECT max(trade_date) FROM raw_quotes) AS latest_price_date
),
gate AS (
  SELECT fund_count, latest_price_date,
         CASE WHEN fund_count < 100 THEN 'too_few_funds'
              WHEN latest_price_date IS NULL THEN 'no_prices'
              WHEN date_diff('day', latest_price_date, DATE '2026-06-30') > 3 THEN 'stale_prices' END AS reason
  FROM gate_inputs
)"""

QUALITY_GATE_SQL = f"WITH {_GATE} SELECT fund_count, latest_price_date, reason IS NULL AS passed, reason FROM gate"

PUBLISH_VERSIONED_SQL = f"""
WITH {_SERVING_COUNTS}, {_GATE}
SELECT '2026-06-30' AS version, table_name, row_count FROM serving_counts
WHERE table_name IN ('funds', 'prices', 'dividends', 'fundamentals', 'fund_snapshots')
  AND (SELECT reason IS NULL FROM gate)
"""

TRANSFORM_CANON_SQL = f"""
WITH {_SERVING_COUNTS}
SELECT 'funds' AS stage, row_count AS rows FROM serving_counts WHERE table_name = 'funds'
UNION ALL SELECT 'prices', row_count FROM serving_counts WHERE table_name = 'prices'
UNION ALL SELECT 'distributions', count(*) FROM canon_dist
UNION ALL SELECT 'fundamentals', row_count FROM serving_counts WHERE table_name = 'fundamentals'
UNION ALL SELECT 'snapshots', row_count FROM serving_counts WHERE table_name = 'funds'
"""

# Serving-contract violations over the serving tables the canonical tables give.
CHECK_CONSTRAINTS_SQL = f"""
WITH {_CANON_PRICES}, {_CANON_DISTRIBUTIONS}, {_ROLLUP}, {_CANON_FUNDAMENTALS}, {_GOLDEN},
funds AS (SELECT ticker, NULLIF(cnpj, '') AS cnpj, name, listed FROM golden),
keyed AS (
  SELECT 'funds' AS table_name, ticker, count(*) AS n FROM funds GROUP BY ticker
  UNION ALL SELECT 'prices', ticker, count(*) FROM canon_prices GROUP BY ticker, trade_date
  UNION ALL SELECT 'dividends', ticker, count(*) FROM rollup GROUP BY ticker, ex_date, kind
  UNION ALL SELECT 'fundamentals', ticker, count(*) FROM canon_fund GROUP BY ticker, as_of
  UNION ALL SELECT 'fund_snapshots', ticker, count(*) FROM funds GROUP BY ticker
),
shared_cnpj AS (SELECT cnpj FROM funds WHERE cnpj IS NOT NULL GROUP BY cnpj HAVING count(DISTINCT ticker) > 1),
violations AS (
  SELECT table_name, 'duplicate_key' AS rule, ticker, sum(n) AS violations FROM keyed WHERE n > 1 GROUP BY table_name, ticker
  UNION ALL SELECT 'funds', 'duplicate_cnpj', ticker, count(*) FROM funds WHERE cnpj IN (SELECT cnpj FROM shared_cnpj) GROUP BY ticker
  UNION ALL SELECT 'funds', 'missing_required', ticker, count(*) FROM funds WHERE name IS NULL OR listed IS NULL GROUP BY ticker
  UNION ALL SELECT 'prices', 'missing_required', ticker, count(*) FROM canon_prices WHERE close IS NULL GROUP BY ticker
  UNION ALL SELECT 'dividends', 'missing_required', ticker, count(*) FROM rollup WHERE amount IS NULL OR kind IS NULL GROUP BY ticker
  UNION ALL SELECT 'prices', 'unknown_ticker', ticker, count(*) FROM canon_prices
    WHERE ticker NOT IN (SELECT ticker FROM funds) GROUP BY ticker
  UNION ALL SELECT 'dividends', 'unknown_ticker', ticker, count(*) FROM rollup
    WHERE ticker NOT IN (SELECT ticker FROM funds) GROUP BY ticker
  UNION ALL SELECT 'fundamentals', 'unknown_ticker', ticker, count(*) FROM canon_fund
    WHERE ticker NOT IN (SELECT ticker FROM funds) GROUP BY ticker
)
SELECT table_name, rule, ticker, CAST(violations AS BIGINT) AS violations FROM violations
"""

# -- landings (payload column left out of the comparison) -------------------

LAND_RAW_SQL = f"""
WITH {_BATCH}
SELECT ticker, trade_date, open, high, low, close, volume, ingested_at FROM raw_quotes
UNION ALL SELECT * FROM batch
"""

LAND_RETRY_SAFE_SQL = f"""
WITH {_BATCH},
fresh AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker, trade_date, ingested_at) AS rn FROM batch) b
  WHERE rn = 1 AND NOT EXISTS (
    SELECT 1 FROM raw_quotes q WHERE q.ticker = b.ticker AND q.trade_date = b.trade_date AND q.ingested_at = b.ingested_at)
)
SELECT ticker, trade_date, ingested_at FROM raw_quotes
UNION ALL SELECT ticker, trade_date, ingested_at FROM fresh
"""

LAND_VENDOR_FUNDAMENTALS_SQL = f"""
WITH scanned AS ({SCAN_FUNDAMENTALS_SQL})
SELECT ticker, as_of, nav_per_share, pvp, assets_total, equity_total, num_investors, liquidity_90d,
       vacancy_physical, vacancy_financial, occupancy_rate, ingested_at FROM raw_fundamentals
UNION ALL
SELECT ticker, as_of, nav_per_share, pvp, assets_total, NULL, NULL, NULL, NULL, NULL, NULL, ingested_at FROM scanned
"""

LAND_VENDOR_DISTRIBUTIONS_SQL = f"""
WITH scanned AS ({SCAN_DISTRIBUTIONS_SQL}),
fresh AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id, ingested_at ORDER BY response_id) AS rn FROM scanned) s
  WHERE rn = 1 AND NOT EXISTS (
    SELECT 1 FROM raw_distributions d WHERE d.event_id = s.event_id AND d.ingested_at = s.ingested_at)
)
SELECT event_id, ticker, ex_date, announce_date, record_date, payment_date, amount, kind, source, ingested_at
FROM raw_distributions
UNION ALL
SELECT event_id, ticker, ex_date, announce_date, record_date, payment_date, amount, kind, source, ingested_at FROM fresh
"""

BACKFILL_EXCHANGE_QUOTES_SQL = f"""
WITH {_EXCHANGE_RECORDS}
SELECT ticker, trade_date, open, high, low, close, volume, ingested_at FROM raw_quotes
UNION ALL
SELECT ticker, trade_date, open, high, low, close, volume, TIMESTAMPTZ '2026-07-01 00:00:00+00' FROM exchange_bars
"""

# Text columns of the appended rows are '' when the universe has no value.
REFRESH_UNIVERSE_SQL = f"""
WITH {_UNIVERSE}
SELECT ticker, cnpj, isin, short_name, long_name, segment, mandate, manager, administrator, listed, ingested_at
FROM raw_fund_list
UNION ALL
SELECT ticker, COALESCE(cnpj, ''), COALESCE(isin, ''), '', COALESCE(name, ''), segment, mandate, '', COALESCE(administrator, ''),
       TRUE, TIMESTAMPTZ '2026-07-01 00:00:00+00'
FROM universe
"""

# What a refresh of the logistic funds lands from the first half of 2026, and each one's newest bar after it.
REFRESH_CHOSEN_FUNDS_SQL = f"""
WITH chosen AS (SELECT DISTINCT ticker FROM raw_fund_list WHERE segment = 'logistic' AND {_valid('ticker')}),
bars AS ({SCAN_PRICE_HISTORY_SQL}),
new_bars AS (
  SELECT b.* FROM bars b ANTI JOIN raw_quotes USING (ticker, trade_date, ingested_at)
  WHERE ticker IN (FROM chosen) AND trade_date BETWEEN DATE '2026-01-01' AND DATE '2026-06-30'
),
events AS (SELECT e.* FROM ({SCAN_DISTRIBUTIONS_SQL}) e ANTI JOIN raw_distributions USING (event_id, ingested_at)),
figures AS (SELECT f.* FROM ({SCAN_FUNDAMENTALS_SQL}) f ANTI JOIN raw_fundamentals USING (ticker, as_of, ingested_at)),
{_RESPONSES},
wrong AS (
  SELECT t AS ticker FROM valid_responses
  WHERE CASE WHEN NOT json_valid(body) THEN true
             WHEN json_extract_string(body, '$.error') = 'true' THEN true
             ELSE module = 'fundamentals' AND coalesce(json_array_length(body, '$.results'), 0) = 0 END
),
known AS (
  SELECT ticker, trade_date, ingested_at, open, high, low, close, volume FROM raw_quotes
  UNION ALL SELECT ticker, trade_date, ingested_at, open, high, low, close, volume FROM new_bars
)
SELECT ticker,
       (SELECT count(DISTINCT (trade_date, ingested_at)) FROM new_bars b WHERE b.ticker = c.ticker) AS price_rows,
       (SELECT count(DISTINCT (event_id, ingested_at)) FROM events e WHERE e.ticker = c.ticker) AS distribution_rows,
       (SELECT count(DISTINCT (as_of, ingested_at)) FROM figures f WHERE f.ticker = c.ticker) AS fundamentals_rows,
       (SELECT count(*) FROM wrong w WHERE w.ticker = c.ticker) AS errors,
       (SELECT max(trade_date) FROM known k WHERE k.ticker = c.ticker) AS last_close_date,
       (SELECT arg_max(close, (trade_date, ingested_at, open, high, low, close)) FROM known k WHERE k.ticker = c.ticker) AS last_close
FROM chosen c
"""

# Reports whose whole result the SQL states.
BY_REPORT = {
    "refresh_chosen_funds": REFRESH_CHOSEN_FUNDS_SQL,
    "clean_identifiers": CLEAN_IDENTIFIERS_SQL,
    "bridge_isin_to_ticker": BRIDGE_ISIN_TO_TICKER_SQL,
    "scan_fund_list": SCAN_FUND_LIST_SQL,
    "classify_vendor_funds": CLASSIFY_VENDOR_FUNDS_SQL,
    "scan_price_history": SCAN_PRICE_HISTORY_SQL,
    "scan_fundamentals": SCAN_FUNDAMENTALS_SQL,
    "scan_distributions": SCAN_DISTRIBUTIONS_SQL,
    "clean_dates": CLEAN_DATES_SQL,
    "scan_fixed_width_quotes": SCAN_FIXED_WIDTH_QUOTES_SQL,
    "quarantine_rejects": QUARANTINE_REJECTS_SQL,
    "reconcile_exchange_prices": RECONCILE_EXCHANGE_PRICES_SQL,
    "filter_price_window": FILTER_PRICE_WINDOW_SQL,
    "filter_reference_month": FILTER_REFERENCE_MONTH_SQL,
    "evolve_schema": EVOLVE_SCHEMA_SQL,
    "build_universe": BUILD_UNIVERSE_SQL,
    "universe_stats": UNIVERSE_STATS_SQL,
    "coverage_report": COVERAGE_REPORT_SQL,
    "export_serving": EXPORT_SERVING_SQL,
    "dataset_manifest": DATASET_MANIFEST_SQL,
    "quality_gate": QUALITY_GATE_SQL,
    "publish_versioned": PUBLISH_VERSIONED_SQL,
    "transform_canon": TRANSFORM_CANON_SQL,
    "check_constraints": CHECK_CONSTRAINTS_SQL,
}

# Landing reports: the SQL states every column but the free-form payload
# (land_retry_safe: the row identities, since which duplicate is kept is free).
LANDINGS = {
    "land_raw": (LAND_RAW_SQL, ["ticker", "trade_date", "open", "high", "low", "close", "volume", "ingested_at"]),
    "land_retry_safe": (LAND_RETRY_SAFE_SQL, ["ticker", "trade_date", "ingested_at"]),
    "land_vendor_fundamentals": (LAND_VENDOR_FUNDAMENTALS_SQL, [
        "ticker", "as_of", "nav_per_share", "pvp", "assets_total", "equity_total", "num_investors", "liquidity_90d",
        "vacancy_physical", "vacancy_financial", "occupancy_rate", "ingested_at"]),
    "land_vendor_distributions": (LAND_VENDOR_DISTRIBUTIONS_SQL, [
        "event_id", "ticker", "ex_date", "announce_date", "record_date", "payment_date", "amount", "kind", "source",
        "ingested_at"]),
    "backfill_exchange_quotes": (BACKFILL_EXCHANGE_QUOTES_SQL, [
        "ticker", "trade_date", "open", "high", "low", "close", "volume", "ingested_at"]),
    "refresh_universe": (REFRESH_UNIVERSE_SQL, [
        "ticker", "cnpj", "isin", "short_name", "long_name", "segment", "mandate", "manager", "administrator", "listed",
        "ingested_at"]),
}
