"""One runnable per report or job, each taking ``(spark, folder)``.

``folder`` holds the lake's tables as ``<name>.parquet``.  Each function reads
the tables it needs, applies the library's operators with the standard run
parameters below, and returns a DataFrame.  Jobs that write (landing,
export, publish) write below the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators import canon, history, metrics, serving
from fundlake.session import prepare
from fundlake.tables import read_table

# The standard reporting day and run instant of a daily refresh.
AS_OF = dt.date(2026, 6, 30)
RUN_TS = dt.datetime(2026, 7, 1, 0, 0, tzinfo=dt.timezone.utc)
# The filing year the universe is built from: the year before the run.
UNIVERSE_YEAR = 2025
# Replay day for historical snapshots.
REPLAY_AS_OF = dt.date(2025, 12, 31)


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    prepare(spark)
    return [read_table(spark, folder, n) for n in names]


def _smallest_ticker(df: DataFrame) -> str | None:
    """The smallest ticker of a table: a one-row summary brought to the driver."""
    row = df.agg(F.min("ticker").alias("t")).first()
    return None if row is None else row["t"]


# -- prices ---------------------------------------------------------------

def dedupe_latest(spark: SparkSession, folder: str) -> DataFrame:
    (rq,) = _tables(spark, folder, "raw_quotes")
    return canon.dedupe_quotes(rq)


def latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    (rq,) = _tables(spark, folder, "raw_quotes")
    return metrics.latest_prices(rq)


def latest_price(spark: SparkSession, folder: str) -> DataFrame:
    (rq,) = _tables(spark, folder, "raw_quotes")
    ticker = _smallest_ticker(rq)
    return metrics.latest_prices(rq, [ticker] if ticker is not None else [])


def liquidity_averages(spark: SparkSession, folder: str) -> DataFrame:
    (rq,) = _tables(spark, folder, "raw_quotes")
    return metrics.liquidity_averages(canon.canon_prices(rq), AS_OF)


def annualized_volatility(spark: SparkSession, folder: str) -> DataFrame:
    (rq,) = _tables(spark, folder, "raw_quotes")
    return metrics.annualized_volatility(canon.canon_prices(rq), AS_OF)


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    (rq,) = _tables(spark, folder, "raw_quotes")
    return metrics.max_drawdown(canon.canon_prices(rq), AS_OF)


# -- distributions --------------------------------------------------------

def trailing_yields(spark: SparkSession, folder: str) -> DataFrame:
    rq, rd = _tables(spark, folder, "raw_quotes", "raw_distributions")
    return metrics.trailing_yields(rq, rd, AS_OF)


def distribution_regularity(spark: SparkSession, folder: str) -> DataFrame:
    (rd,) = _tables(spark, folder, "raw_distributions")
    return metrics.distribution_regularity(rd, AS_OF)


def last_distribution(spark: SparkSession, folder: str) -> DataFrame:
    (rd,) = _tables(spark, folder, "raw_distributions")
    return metrics.last_distribution(rd)


def rollup_distributions(spark: SparkSession, folder: str) -> DataFrame:
    (rd,) = _tables(spark, folder, "raw_distributions")
    return serving.rollup_distributions(canon.canon_distributions(rd))


def upcoming_distributions(spark: SparkSession, folder: str) -> DataFrame:
    (rd,) = _tables(spark, folder, "raw_distributions")
    return serving.upcoming_distributions(serving.rollup_distributions(canon.canon_distributions(rd)), AS_OF)


def distribution_history(spark: SparkSession, folder: str) -> DataFrame:
    (rd,) = _tables(spark, folder, "raw_distributions")
    ticker = _smallest_ticker(rd)
    return serving.distribution_history(serving.rollup_distributions(canon.canon_distributions(rd)), ticker or "")


def identify_distributions(spark: SparkSession, folder: str) -> DataFrame:
    from fundlake.functions import distribution_event_id

    (rd,) = _tables(spark, folder, "raw_distributions")
    derived = distribution_event_id(F.col("ticker"), F.col("ex_date"), F.col("payment_date"), F.col("kind"), F.col("amount"), F.col("source"))
    return rd.select(
        "ticker", "ex_date", "kind", "amount",
        F.coalesce(F.col("event_id"), derived).alias("event_id_filled"),
        derived.alias("derived_id"),
        F.when(F.col("event_id").isNotNull(), F.col("event_id") == derived).alias("matches"),
    )


def yield_history(spark: SparkSession, folder: str) -> DataFrame:
    rq, rd = _tables(spark, folder, "raw_quotes", "raw_distributions")
    return metrics.yield_history(canon.canon_prices(rq), canon.canon_distributions(rd), AS_OF)


def replay_snapshot_as_of(spark: SparkSession, folder: str) -> DataFrame:
    rq, rd = _tables(spark, folder, "raw_quotes", "raw_distributions")
    return metrics.replay_snapshot_as_of(rq, rd, REPLAY_AS_OF)


# -- funds and fundamentals -----------------------------------------------

def latest_filing(spark: SparkSession, folder: str) -> DataFrame:
    (rf,) = _tables(spark, folder, "raw_filings")
    cols = ["ticker", "cnpj", "reference_month", "name", "isin", "segment", "mandate", "administrator",
            "listed", "equity_total", "nav_per_share", "ingested_at"]
    return canon.latest_filing(rf.drop("payload")).select(*cols)


def fund_golden_record(spark: SparkSession, folder: str) -> DataFrame:
    fl, rf = _tables(spark, folder, "raw_fund_list", "raw_filings")
    return canon.fund_golden_record(fl, rf)


def combine_fundamentals(spark: SparkSession, folder: str) -> DataFrame:
    fu, rf = _tables(spark, folder, "raw_fundamentals", "raw_filings")
    return canon.combine_fundamentals(fu, rf)


def latest_fundamentals(spark: SparkSession, folder: str) -> DataFrame:
    fu, rf = _tables(spark, folder, "raw_fundamentals", "raw_filings")
    ticker = _smallest_ticker(fu)
    return serving.latest_fundamentals(canon.combine_fundamentals(fu, rf), ticker or "")


def latest_valuation(spark: SparkSession, folder: str) -> DataFrame:
    fu, rf, rq = _tables(spark, folder, "raw_fundamentals", "raw_filings", "raw_quotes")
    return metrics.latest_valuation(fu, rf, rq)


def fund_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Write the snapshot table whole and return what was written."""
    return _lake(spark, folder, "snapshots").write_table("canon/fund_snapshots", _snapshots(spark, folder))


def _snapshots(spark: SparkSession, folder: str) -> DataFrame:
    fl, rf, rq, rd, fu = _tables(spark, folder, "raw_fund_list", "raw_filings", "raw_quotes", "raw_distributions", "raw_fundamentals")
    return metrics.fund_snapshots_from_raw(fl, rf, rq, rd, fu, AS_OF, RUN_TS)


def serving_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return serving.serving_snapshots(_snapshots(spark, folder))


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return serving.segment_summary(serving_snapshots(spark, folder))


def fund_liquidity_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return serving.fund_liquidity_ranking(_snapshots(spark, folder))


def project_serving(spark: SparkSession, folder: str) -> DataFrame:
    (fl,) = _tables(spark, folder, "raw_fund_list")
    return serving.project_serving(serving.funds_from_fund_list(canon.latest_fund_rows(fl)))


def list_funds(spark: SparkSession, folder: str) -> DataFrame:
    return serving.list_funds(project_serving(spark, folder), 20)


def screen_funds(spark: SparkSession, folder: str) -> DataFrame:
    fl, rq, rd = _tables(spark, folder, "raw_fund_list", "raw_quotes", "raw_distributions")
    ty = metrics.trailing_yields(rq, rd, AS_OF)
    universe = fl.select("ticker").distinct()
    return serving.screen_funds(ty.join(universe, "ticker", "left_semi"), 0.05, 10)


# -- vendor responses -----------------------------------------------------

def clean_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    from fundlake.sources import vendor

    (qr,) = _tables(spark, folder, "quote_responses")
    return vendor.clean_identifiers(qr)


def scan_fund_list(spark: SparkSession, folder: str) -> DataFrame:
    from fundlake.sources import vendor

    (fl,) = _tables(spark, folder, "fund_list_responses")
    return vendor.scan_fund_list(fl).select("response_id", "position", "ticker", "name", "segment", "mandate", "listed", "ingested_at")


def classify_vendor_funds(spark: SparkSession, folder: str) -> DataFrame:
    from fundlake.sources import vendor

    (fl,) = _tables(spark, folder, "fund_list_responses")
    return vendor.classify_vendor_funds(fl)


def scan_price_history(spark: SparkSession, folder: str) -> DataFrame:
    from fundlake.sources import vendor

    (qr,) = _tables(spark, folder, "quote_responses")
    return vendor.scan_price_history(qr)


def scan_distributions(spark: SparkSession, folder: str) -> DataFrame:
    from fundlake.sources import vendor

    (qr,) = _tables(spark, folder, "quote_responses")
    return vendor.scan_distributions(qr)


def scan_fundamentals(spark: SparkSession, folder: str) -> DataFrame:
    from fundlake.sources import vendor

    (qr,) = _tables(spark, folder, "quote_responses")
    _lake(spark, folder, "fundamentals").write_table("rejects/fundamentals_responses", vendor.response_errors(qr, "fundamentals"))
    return vendor.scan_fundamentals(qr)


def clean_dates(spark: SparkSession, folder: str) -> DataFrame:
    from fundlake.sources import vendor

    (qr,) = _tables(spark, folder, "quote_responses")
    return vendor.clean_dates(qr)


# -- exchange files -------------------------------------------------------

def scan_fixed_width_quotes(spark: SparkSession, folder: str) -> DataFrame:
    from fundlake.sources import exchange

    (el,) = _tables(spark, folder, "exchange_lines")
    lines = _lake(spark, folder, "exchange").set_rejects_apart("exchange_lines", exchange.classify_lines(el))
    return exchange.accepted_quotes(lines.where("outcome = 'accepted'"))


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    from fundlake.sources import exchange

    (el,) = _tables(spark, folder, "exchange_lines")
    lines = _lake(spark, folder, "exchange").set_rejects_apart("exchange_lines", exchange.classify_lines(el))
    return lines.select("line_id", "file_name", "reject_reason")


def reconcile_exchange_prices(spark: SparkSession, folder: str) -> DataFrame:
    from fundlake.sources import exchange

    rq, el = _tables(spark, folder, "raw_quotes", "exchange_lines")
    return exchange.reconcile_exchange_prices(canon.canon_prices(rq), el)


# -- regulator filings ----------------------------------------------------

def scan_zipped_csv(spark: SparkSession, folder: str) -> DataFrame:
    from fundlake.sources import regulator

    (fa,) = _tables(spark, folder, "filing_archives")
    return regulator.scan_zipped_csv(fa)


def conform_headers(spark: SparkSession, folder: str) -> DataFrame:
    from fundlake.sources import regulator

    (fa,) = _tables(spark, folder, "filing_archives")
    rows = regulator.conform_headers(fa).where(F.col("row_number") >= 2)
    fields = list(regulator.KEY_ALIASES) + list(regulator.MONTHLY_ALIASES)
    return rows.select("archive_id", "member", "row_number", "section", *fields)


def scan_fund_registry(spark: SparkSession, folder: str) -> DataFrame:
    from fundlake.sources import regulator

    (fa,) = _tables(spark, folder, "filing_archives")
    classified = regulator.classify_rows(fa, regulator.REGISTRY_MARKER).select(*regulator.REGISTRY_COLUMNS)
    rows = _lake(spark, folder, "registry").set_rejects_apart("registry_rows", classified)
    return regulator.registry_rows(rows.where("outcome = 'accepted'"))


def classify_regulator_funds(spark: SparkSession, folder: str) -> DataFrame:
    from fundlake.sources import regulator

    (fa,) = _tables(spark, folder, "filing_archives")
    return regulator.classify_regulator_funds(fa)


def scan_property_vacancy(spark: SparkSession, folder: str) -> DataFrame:
    from fundlake.sources import regulator

    (fa,) = _tables(spark, folder, "filing_archives")
    return regulator.scan_property_vacancy(fa)


def clean_locale_numbers(spark: SparkSession, folder: str) -> DataFrame:
    from fundlake.sources import regulator

    (fa,) = _tables(spark, folder, "filing_archives")
    return regulator.clean_locale_numbers(fa)


def quarantine_filing_rejects(spark: SparkSession, folder: str) -> DataFrame:
    from fundlake.sources import regulator

    (fa,) = _tables(spark, folder, "filing_archives")
    rows = _lake(spark, folder, "filings").set_rejects_apart("filing_rows", regulator.classify_rows(fa))
    return regulator.filing_rejects(rows.where("outcome = 'rejected'"))


def consolidate_filings(spark: SparkSession, folder: str) -> DataFrame:
    from fundlake.sources import regulator

    (fa,) = _tables(spark, folder, "filing_archives")
    return regulator.consolidate_filings(fa)


def attach_lineage(spark: SparkSession, folder: str) -> DataFrame:
    from fundlake.sources import regulator

    (fa,) = _tables(spark, folder, "filing_archives")
    return regulator.attach_lineage(fa)


def bridge_isin_to_ticker(spark: SparkSession, folder: str) -> DataFrame:
    from fundlake.functions import ticker_from_isin

    (rf,) = _tables(spark, folder, "raw_filings")
    isins = rf.select("isin").distinct()
    return isins.select("isin", ticker_from_isin(F.col("isin")).alias("isin_ticker"))


# -- histories --------------------------------------------------------------

def total_return_history(spark: SparkSession, folder: str) -> DataFrame:
    rq, rd = _tables(spark, folder, "raw_quotes", "raw_distributions")
    return history.total_return_history(canon.canon_prices(rq), canon.canon_distributions(rd))


def price_gaps(spark: SparkSession, folder: str) -> DataFrame:
    from fundlake.sources import exchange

    rq, el = _tables(spark, folder, "raw_quotes", "exchange_lines")
    return history.price_gaps(rq, exchange.scan_fixed_width_quotes(el))


def distribution_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Write the serving calendar whole and return what was written."""
    (rd,) = _tables(spark, folder, "raw_distributions")
    lake = _lake(spark, folder, "calendar")
    lake.write_table("serving/calendar_events", history.distribution_calendar(canon.canon_distributions(rd), AS_OF))
    return spark.read.parquet(lake.path("serving", "calendar_events"))


def fund_property_vacancy(spark: SparkSession, folder: str) -> DataFrame:
    from fundlake.sources import regulator

    fa, rf = _tables(spark, folder, "filing_archives", "raw_filings")
    return history.fund_property_vacancy(regulator.scan_property_vacancy(fa), rf)


# -- universe ---------------------------------------------------------------

def build_universe(spark: SparkSession, folder: str) -> DataFrame:
    from fundlake.operators import universe

    pages, rf = _tables(spark, folder, "fund_list_responses", "raw_filings")
    return universe.build_universe(pages, rf, UNIVERSE_YEAR)


def universe_stats(spark: SparkSession, folder: str) -> DataFrame:
    from fundlake.operators import universe

    pages, rf = _tables(spark, folder, "fund_list_responses", "raw_filings")
    return universe.universe_stats(pages, rf, UNIVERSE_YEAR)


def coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    from fundlake.operators import universe

    pages, rf = _tables(spark, folder, "fund_list_responses", "raw_filings")
    return universe.coverage_report(pages, rf, UNIVERSE_YEAR)


# -- landing, export and jobs ---------------------------------------------

# Parameters of the standard published dataset.
PUBLISH_VERSION = "2026-06-30"
PUBLISH_RUN_ID = "r-20260630"
MIN_FUNDS = 100
MAX_LAG_DAYS = 3
FILING_MONTH = "2025-06"
PRICE_WINDOW = (dt.date(2024, 6, 30), dt.date(2026, 6, 30))


def _lake(spark: SparkSession, folder: str, label: str):
    from fundlake.sinks.lake import Lake

    return Lake.fresh(spark, label, history=folder)


def land_raw(spark: SparkSession, folder: str) -> DataFrame:
    from fundlake import schemas
    from fundlake.operators import landing
    from fundlake.sources import vendor

    lake = _lake(spark, folder, "land-raw")
    (qr,) = _tables(spark, folder, "quote_responses")
    rows = lake.append_raw("raw_quotes", landing.price_rows(qr))
    lake.report_landing("raw_quotes", rows, vendor.response_errors(qr, "history").count())
    return lake.read_raw("raw_quotes", schemas.RAW_QUOTES)


def land_retry_safe(spark: SparkSession, folder: str) -> DataFrame:
    from fundlake import schemas
    from fundlake.operators import landing

    lake = _lake(spark, folder, "land-retry")
    (qr,) = _tables(spark, folder, "quote_responses")
    batch = landing.price_rows(qr)
    lake.append_new("raw_quotes", schemas.RAW_QUOTES, batch, landing.QUOTE_IDENTITY, landing.ingest_days(qr))
    return lake.read_raw("raw_quotes", schemas.RAW_QUOTES)


def land_vendor_distributions(spark: SparkSession, folder: str) -> DataFrame:
    from fundlake import schemas
    from fundlake.plans import refresh

    lake = _lake(spark, folder, "land-dist")
    (qr,) = _tables(spark, folder, "quote_responses")
    lake.report_landing("raw_distributions", *refresh.land_responses(lake, qr, "dividends")[:2])
    return lake.read_raw("raw_distributions", schemas.RAW_DISTRIBUTIONS)


def land_vendor_fundamentals(spark: SparkSession, folder: str) -> DataFrame:
    from fundlake import schemas
    from fundlake.operators import landing
    from fundlake.sources import vendor

    lake = _lake(spark, folder, "land-fund")
    (qr,) = _tables(spark, folder, "quote_responses")
    rows = lake.append_raw("raw_fundamentals", landing.fundamental_rows(qr))
    lake.report_landing("raw_fundamentals", rows, vendor.response_errors(qr, "fundamentals").count())
    return lake.read_raw("raw_fundamentals", schemas.RAW_FUNDAMENTALS)


def land_regulator_filings(spark: SparkSession, folder: str) -> DataFrame:
    from fundlake import schemas
    from fundlake.plans import refresh

    lake = _lake(spark, folder, "land-filings")
    (fa,) = _tables(spark, folder, "filing_archives")
    refresh.land_filings(lake, fa, RUN_TS)
    return lake.read_raw("raw_filings", schemas.RAW_FILINGS)


def backfill_exchange_quotes(spark: SparkSession, folder: str) -> DataFrame:
    from fundlake import schemas
    from fundlake.sources import exchange

    lake = _lake(spark, folder, "backfill")
    (el,) = _tables(spark, folder, "exchange_lines")
    lake.append_raw("raw_quotes", exchange.backfill_rows(el, RUN_TS))
    exchange.rejected_lines(el).write.mode("overwrite").parquet(lake.path("rejects", "exchange_lines"))
    return lake.read_raw("raw_quotes", schemas.RAW_QUOTES)


def refresh_universe(spark: SparkSession, folder: str) -> DataFrame:
    from fundlake import schemas
    from fundlake.plans import refresh

    lake = _lake(spark, folder, "universe")
    pages, rf = _tables(spark, folder, "fund_list_responses", "raw_filings")
    refresh.refresh_universe(lake, pages, rf, RUN_TS, UNIVERSE_YEAR)
    return lake.read_raw("raw_fund_list", schemas.RAW_FUND_LIST)


def filter_price_window(spark: SparkSession, folder: str) -> DataFrame:
    from fundlake.operators import landing

    rq, fl = _tables(spark, folder, "raw_quotes", "raw_fund_list")
    return landing.filter_price_window(rq, fl.select("ticker"), *PRICE_WINDOW)


def filter_reference_month(spark: SparkSession, folder: str) -> DataFrame:
    from fundlake.operators import landing

    (rf,) = _tables(spark, folder, "raw_filings")
    return landing.filter_reference_month(rf, FILING_MONTH).select("cnpj", "ticker", "reference_month", "equity_total", "ingested_at")


def evolve_schema(spark: SparkSession, folder: str) -> DataFrame:
    from pyspark.sql import types as T

    from fundlake.operators.schema import evolve_schema as evolve
    from fundlake.operators.schema import with_added_columns

    (fu,) = _tables(spark, folder, "raw_fundamentals")
    target = with_added_columns(fu.schema, T.StructField("currency", T.StringType()), T.StructField("dividend_yield", T.DoubleType()))
    return evolve(fu, target)


def _raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    names = ["raw_fund_list", "raw_quotes", "raw_distributions", "raw_fundamentals", "raw_filings"]
    return dict(zip(names, _tables(spark, folder, *names)))


def _serving(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The serving tables over canonical tables that are written once and read by all of them."""
    from fundlake.sinks import serving as serving_sink

    lake = _lake(spark, folder, "canon")
    c = {name: lake.write_table(f"canon/{name}", df) for name, df in serving_sink.canon_from_raw(_raw(spark, folder)).items()}
    snapshots = metrics.fund_snapshots(c["funds"], c["prices"], c["distributions"], c["fundamentals"], AS_OF, RUN_TS)
    return serving_sink.serving_tables(c["funds"], c["prices"], c["distributions"], c["fundamentals"], snapshots)


def export_serving(spark: SparkSession, folder: str) -> DataFrame:
    from fundlake.sinks import serving as serving_sink

    lake = _lake(spark, folder, "export")
    written = serving_sink.export_serving(spark, _serving(spark, folder), lake.path("serving"), RUN_TS, AS_OF)
    serving_sink.write_violations(lake.path("serving"), written)
    return serving_sink.row_counts(written, serving_sink.SERVING_TABLES + serving_sink.EXTRA_TABLES)


# The earlier release holds what was ingested before this instant.
LAST_RELEASE = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def _release(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "funds": serving.project_serving(serving.funds_from_fund_list(canon.latest_fund_rows(raw["raw_fund_list"]))),
        "prices": canon.canon_prices(raw["raw_quotes"]),
        "dividends": serving.rollup_distributions(canon.canon_distributions(raw["raw_distributions"])),
        "fundamentals": canon.combine_fundamentals(raw["raw_fundamentals"], raw["raw_filings"]),
    }


def release_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What a consumer of last month's release has to add, replace and drop to hold today's."""
    from fundlake.operators import releases

    raw = _raw(spark, folder)
    before = {name: rows.where(F.col("ingested_at") < F.lit(LAST_RELEASE)) for name, rows in raw.items()}
    return releases.release_changes(_release(before), _release(raw))


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    from fundlake.operators import quality

    return quality.check_constraints(_serving(spark, folder))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    from fundlake.operators import quality

    return quality.dataset_manifest(_serving(spark, folder), PUBLISH_VERSION, PUBLISH_RUN_ID, RUN_TS)


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    from fundlake.operators import quality

    fl, rq = _tables(spark, folder, "raw_fund_list", "raw_quotes")
    return quality.quality_gate(fl, rq, AS_OF, MIN_FUNDS, MAX_LAG_DAYS)


def publish_versioned(spark: SparkSession, folder: str) -> DataFrame:
    from fundlake.operators import quality
    from fundlake.sinks import serving as serving_sink

    lake = _lake(spark, folder, "publish")
    dataset = serving_sink.export_serving(spark, _serving(spark, folder), lake.path("serving"), RUN_TS, AS_OF)
    raw = _raw(spark, folder)
    verdict = quality.quality_gate(raw["raw_fund_list"], raw["raw_quotes"], AS_OF, MIN_FUNDS, MAX_LAG_DAYS).first()
    return serving_sink.publish_versioned(
        spark, dataset, lake.path("published"), AS_OF.isoformat(), PUBLISH_RUN_ID, RUN_TS, bool(verdict["passed"])
    )


def transform_canon(spark: SparkSession, folder: str) -> DataFrame:
    from fundlake.plans import refresh

    lake = _lake(spark, folder, "transform")
    report = refresh.transform_canon(lake, AS_OF, RUN_TS)
    return spark.createDataFrame([(s, r) for s, _, r, _ in report.stages], "stage string, rows bigint")


def _settings(**kw):
    from fundlake.plans.refresh import RunSettings

    return RunSettings(as_of=AS_OF, run_ts=RUN_TS, universe_year=UNIVERSE_YEAR, min_funds=MIN_FUNDS,
                       max_lag_days=MAX_LAG_DAYS, run_id=PUBLISH_RUN_ID, **kw)


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    from fundlake.plans import refresh

    lake = _lake(spark, folder, "daily")
    pages, qr = _tables(spark, folder, "fund_list_responses", "quote_responses")
    return refresh.daily_refresh(lake, pages, qr, _settings()).to_frame(spark)


# The standard choice of a partial refresh: funds of one segment and the first half of 2026.
CHOSEN_SEGMENT = "logistic"
CHOSEN_WINDOW = (dt.date(2026, 1, 1), dt.date(2026, 6, 30))


def refresh_chosen_funds(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the funds of one segment only; one row per fund of what landed and where its price stands."""
    from fundlake.plans import refresh

    fl, qr = _tables(spark, folder, "raw_fund_list", "quote_responses")
    chosen = fl.where(F.col("segment") == CHOSEN_SEGMENT).select("ticker")
    return refresh.refresh_chosen_funds(_lake(spark, folder, "chosen"), qr, _settings(), chosen, CHOSEN_WINDOW)[1]


def monthly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    from fundlake.plans import refresh

    lake = _lake(spark, folder, "monthly")
    fa, pages, qr = _tables(spark, folder, "filing_archives", "fund_list_responses", "quote_responses")
    return refresh.monthly_refresh(lake, fa, pages, qr, _settings()).to_frame(spark)
