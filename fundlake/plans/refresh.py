"""Refresh jobs over a lake: landing, canonical transforms, snapshots, export, gate, publish.

Each job is one Spark application composing the operators; control returns
to the driver only for one-row counts and the gate's verdict.  Stages report
(stage, status, rows, errors); a failed landing of one source is recorded and
the run goes on, a failed transform stops the run and the later stages are
skipped, and the run report is written even after a failure.
"""

from __future__ import annotations

import datetime as dt
import json
import sys
import time
import traceback
import uuid
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake import schemas
from fundlake.functions import clean_ticker, is_valid_ticker
from fundlake.operators import landing, metrics, quality, universe
from fundlake.plans import merge
from fundlake.session import write_text
from fundlake.sinks import serving as serving_sink
from fundlake.sinks.lake import Lake
from fundlake.sources import regulator, vendor

REPORT_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("errors", T.LongType()),
])
LANDING_STAGES = ["land_prices", "land_distributions", "land_fundamentals"]
CANON_STAGES = ["funds", "prices", "distributions", "fundamentals", "snapshots"]
DAILY_STAGES = ["universe", *LANDING_STAGES, *CANON_STAGES, "export", "gate", "publish"]


@dataclass
class RunReport:
    run_id: str
    stages: list[tuple[str, str, int, int]] = field(default_factory=list)
    failure: str | None = None
    details: list[dict] = field(default_factory=list)
    since: float = field(default_factory=time.monotonic)

    def add(self, stage: str, status: str, rows: int = 0, errors: int = 0) -> None:
        """Note a stage's outcome, the seconds since the stage before it and the error being handled, if any."""
        now = time.monotonic()
        failed = status == "failed" and sys.exc_info()[0] is not None
        self.stages.append((stage, status, rows, errors))
        self.details.append({"seconds": round(now - self.since, 3), "error": traceback.format_exc() if failed else None})
        self.since = now

    def stop(self, stages: list[str]) -> None:
        """Note the failure at hand: the first stage without a row failed, those after it are skipped."""
        self.failure = traceback.format_exc()
        done = {stage for stage, *_ in self.stages}
        for i, stage in enumerate([s for s in stages if s not in done]):
            self.add(stage, "skipped" if i else "failed", 0, 0 if i else 1)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.stages, REPORT_SCHEMA)

    def to_json(self) -> str:
        return json.dumps({
            "run_id": self.run_id,
            "failure": self.failure,
            "stages": [dict(zip(["stage", "status", "rows", "errors"], s)) | d for s, d in zip(self.stages, self.details)],
        })


def _count(df: DataFrame) -> int:
    return int(df.count())


# -- landing --------------------------------------------------------------

class Landing(NamedTuple):
    """Outcome of landing one module: rows new to the raw table, responses in error, rows scanned in all."""

    appended: int
    errors: int
    scanned: int


# Per module of saved responses: raw table, its rows, their identity, the scan that they come from.
MODULES = {
    "history": ("raw_quotes", landing.price_rows, landing.QUOTE_IDENTITY, vendor.scan_price_history),
    "dividends": ("raw_distributions", landing.distribution_rows, landing.DISTRIBUTION_IDENTITY, vendor.scan_distributions),
    "fundamentals": ("raw_fundamentals", landing.fundamental_rows, landing.FUNDAMENTAL_IDENTITY, vendor.scan_fundamentals),
}


def failed_responses(responses: DataFrame, module: str) -> DataFrame:
    """Responses of valid tickers whose body is an error message or not JSON; for fundamentals also those without results."""
    reasons = ["unparsable_body", "error_body", *(["empty_results"] if module == "fundamentals" else [])]
    return vendor.response_errors(responses, module).where(F.col("reason").isin(reasons))


def land_responses(lake: Lake, responses: DataFrame, module: str, tickers: DataFrame | None = None,
                   price_window: tuple[dt.date, dt.date] | None = None, batch: str | None = None) -> Landing:
    """Land one module of saved vendor responses of the given tickers (all when None).

    Other tickers' responses count nowhere.  Responses landed before are known by their id from
    a ledger, which also tells their rows and errors, so no body is parsed again.  ``price_window``
    keeps bars between two days, both inclusive; such a landing takes only part of a response and
    stays out of the ledger.  Either way identities already landed are skipped, so a landing that
    stopped can be run again.  ``batch`` names the landing.
    """
    if module not in MODULES:
        raise ValueError(f"unknown module {module!r}")
    table, rows_of, identity, scan = MODULES[module]
    selected = landing.for_tickers(responses, tickers).where(F.col("module") == module)
    if price_window and module == "history":
        rows = landing.filter_price_window(rows_of(selected), None, *price_window)
        appended = lake.append_new(table, schemas.RAW[table], rows, identity, landing.ingest_days(selected), batch)
        return Landing(appended, failed_responses(selected, module).count(), rows.count())
    new, appended = selected.join(lake.read_ledger(table), "response_id", "left_anti"), 0
    if not new.isEmpty():
        appended = lake.append_new(table, schemas.RAW[table], rows_of(new), identity, landing.ingest_days(new), batch)
        outcomes = scan(new).select("response_id", F.lit(1).alias("row"), F.lit(False).alias("failed")).unionByName(
            failed_responses(new, module).select("response_id", F.lit(0).alias("row"), F.lit(True).alias("failed")))
        outcomes = outcomes.groupBy("response_id").agg(F.sum("row").alias("rows"), F.max("failed").alias("error"))
        lake.note_landed(table, new.select("response_id").distinct().join(outcomes, "response_id", "left")
                         .fillna(0, ["rows"]).fillna(False, ["error"]))
    known = lake.read_ledger(table).join(selected.select("response_id"), "response_id", "left_semi")
    totals = known.dropDuplicates(["response_id"]).agg(F.count_if("error").alias("errors"), F.sum("rows").alias("scanned")).first()
    return Landing(appended, totals["errors"], totals["scanned"] or 0)


def land_universe(lake: Lake, universe_rows: DataFrame, run_ts) -> int:
    """Append universe rows to the raw fund list (retry-safe on ticker and ingestion time)."""
    rows = landing.fund_list_rows(universe_rows, run_ts)
    return lake.append_new("raw_fund_list", schemas.RAW_FUND_LIST, rows, landing.FUND_LIST_IDENTITY)


def refresh_universe(lake: Lake, fund_pages: DataFrame, filings: DataFrame, run_ts, year: int,
                     dry_run: bool = False) -> tuple[int, dict]:
    """Discover the universe and append it to the raw fund list; returns (rows appended, universe stats).

    The stats (one row) are also written under ``reports/``.  A dry run
    computes the stats but writes nothing and appends nothing.
    """
    stats = universe.universe_stats(fund_pages, filings, year).first().asDict()
    if dry_run:
        return 0, stats
    lake.spark.createDataFrame([stats]).write.mode("overwrite").json(lake.path("reports", "universe_stats"))
    return land_universe(lake, universe.build_universe(fund_pages, filings, year), run_ts), stats


def count_filing_rejects(archives: DataFrame) -> int:
    """Filing rows and files that can't be keyed."""
    return _count(regulator.filing_rejects(regulator.classify_rows(archives)))


def land_filings(lake: Lake, archives: DataFrame, run_ts, month: str | None = None) -> int:
    """Land regulator archives as one consolidated row per (cnpj, reference date), optionally one month."""
    consolidated = regulator.consolidate_filings(archives)
    if month is not None:
        consolidated = landing.filter_reference_month(consolidated, month)
    rows = landing.filing_rows(consolidated, run_ts)
    return lake.append_new("raw_filings", schemas.RAW_FILINGS, rows, landing.FILING_IDENTITY)


# -- canonical transforms -------------------------------------------------

def raw_tables(lake: Lake) -> dict[str, DataFrame]:
    return {name: lake.read_raw(name, schema) for name, schema in schemas.RAW.items()}


def ensure_tables(lake: Lake) -> None:
    """Create missing canonical tables (empty, with the declared schema)."""
    for name, schema in schemas.CANON.items():
        lake.ensure_canon(name, schema)


def recent_prices(lake: Lake, funds: DataFrame, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    """The bars that metrics need, from the last months' files, and each fund's newest bar.

    Older months are read only when a fund has no bar in the recent ones, and then for such funds.
    """
    start = as_of - dt.timedelta(days=max(metrics.LIQUIDITY_WINDOW_DAYS, metrics.DRAWDOWN_WINDOW_DAYS))
    recent = lake.read_canon("prices", schemas.CANON_PRICES, since=start)
    newest = metrics.newest_bars(recent)
    without = funds.select("ticker").join(newest, "ticker", "left_anti")
    if not without.isEmpty():
        older = lake.read_canon("prices", schemas.CANON_PRICES).join(without, "ticker", "left_semi")
        newest = newest.unionByName(metrics.newest_bars(older))
    return recent, newest


def run_canon_stage(lake: Lake, stage: str, as_of, run_ts) -> int:
    """Merge what landed into one canonical table (or rebuild the snapshots); returns its row count."""
    if stage == "snapshots":
        c = {name: lake.read_canon(name, schema) for name, schema in schemas.CANON.items() if name != "prices"}
        recent, newest = recent_prices(lake, c["funds"], as_of)
        snap = metrics.fund_snapshots(c["funds"], recent, c["distributions"], c["fundamentals"], as_of, run_ts, newest)
        snap.write.mode("overwrite").parquet(lake.canon_path("fund_snapshots"))
        return _count(lake.spark.read.parquet(lake.canon_path("fund_snapshots")))
    if stage not in merge.TABLES:
        raise ValueError(f"unknown stage {stage!r}; expected one of {CANON_STAGES}")
    merge.merge_landed(lake, stage)
    return _count(lake.read_canon(stage, schemas.CANON[stage]))


def transform_canon(lake: Lake, as_of, run_ts, stage: str | None = None) -> RunReport:
    """Run the canonical stages in order (or one named stage); the first failure stops the sequence."""
    if stage is not None and stage not in CANON_STAGES:
        raise ValueError(f"unknown stage {stage!r}; expected one of {CANON_STAGES}")
    ensure_tables(lake)
    report = RunReport(run_id="transform")
    for s in CANON_STAGES if stage is None else [stage]:
        report.add(s, "ok", run_canon_stage(lake, s, as_of, run_ts), 0)
    return report


def canon_tables(lake: Lake) -> dict[str, DataFrame]:
    out = {name: lake.read_canon(name, schema) for name, schema in schemas.CANON.items()}
    out["snapshots"] = lake.spark.read.parquet(lake.canon_path("fund_snapshots"))
    return out


# -- daily and monthly runs -----------------------------------------------

@dataclass
class RunSettings:
    as_of: dt.date
    run_ts: dt.datetime
    universe_year: int
    min_funds: int = 100
    max_lag_days: int = 3
    run_id: str = "run"
    dry_run: bool = False
    monthly_tag: str | None = None


def _write_report(lake: Lake, report: RunReport) -> None:
    write_text(lake.spark, lake.path("reports", f"{report.run_id}.json"), report.to_json())


def _refresh(lake: Lake, responses: DataFrame, settings: RunSettings, report: RunReport, tickers: DataFrame,
             price_window: tuple[dt.date, dt.date] | None = None, batch: str | None = None) -> None:
    """Land the tickers' responses, then merge, rebuild the snapshots, export, gate and publish, noting each stage."""
    spark = lake.spark
    for stage, module in zip(LANDING_STAGES, MODULES, strict=True):
        try:
            landed = land_responses(lake, responses, module, tickers, price_window, batch)
            report.add(stage, "ok", landed.scanned, landed.errors)
        except Exception:
            report.failure = traceback.format_exc()
            report.add(stage, "failed", 0, 1)
    ensure_tables(lake)
    for stage in CANON_STAGES:
        report.add(stage, "ok", run_canon_stage(lake, stage, settings.as_of, settings.run_ts))
    c = canon_tables(lake)
    tables = serving_sink.serving_tables(c["funds"], c["prices"], c["distributions"], c["fundamentals"], c["snapshots"])
    folder = lake.path("serving", settings.run_id)
    dataset = serving_sink.export_serving(spark, tables, folder, settings.run_ts, settings.as_of)
    serving_sink.write_violations(folder, dataset)
    report.add("export", "ok", sum(dataset[name].count() for name in serving_sink.SERVING_TABLES))
    raw = raw_tables(lake)
    verdict = quality.quality_gate(raw["raw_fund_list"], raw["raw_quotes"], settings.as_of, settings.min_funds, settings.max_lag_days).first()
    if not verdict["passed"]:
        raise GateError(verdict["reason"])
    report.add("gate", "ok")
    serving_sink.publish_versioned(spark, dataset, lake.path("published"), settings.as_of.isoformat(), settings.run_id,
                                   settings.run_ts, True, settings.monthly_tag)
    report.add("publish", "ok", 1)


class GateError(RuntimeError):
    """The dataset must not be published; the text is the first failing reason."""


def daily_refresh(lake: Lake, fund_pages: DataFrame, responses: DataFrame, settings: RunSettings,
                  report: RunReport | None = None) -> RunReport:
    """The daily run: universe, landing, the four merges, snapshots, export, gate and publish.

    Each stage reports ok, failed or skipped, its rows (for landings the rows scanned, for
    canonical tables and the export the rows they hold, for a publish 1) and its errors.
    Responses in error leave a landing ok.  The first other stage that fails has one error,
    and the stages after it are skipped.  A dry run stops after the universe and writes
    nothing, not even a report.
    """
    report = report or RunReport(run_id=settings.run_id)
    try:
        filings = lake.read_raw("raw_filings", schemas.RAW_FILINGS)
        uni = universe.build_universe(fund_pages, filings, settings.universe_year)
        if settings.dry_run:
            report.add("universe", "ok", _count(uni))
            return report
        land_universe(lake, uni, settings.run_ts)
        landed_universe = lake.read_raw("raw_fund_list", schemas.RAW_FUND_LIST).where(
            F.col("ingested_at") == F.lit(settings.run_ts).cast("timestamp")
        ).select("ticker").distinct()
        report.add("universe", "ok", _count(landed_universe))
        _refresh(lake, responses, settings, report, landed_universe)
    except Exception:
        report.stop(DAILY_STAGES)
    if not settings.dry_run:
        _write_report(lake, report)
    return report


def refresh_chosen_funds(lake: Lake, responses: DataFrame, settings: RunSettings, tickers: DataFrame | None = None,
                         price_window: tuple[dt.date, dt.date] | None = None) -> tuple[RunReport, DataFrame]:
    """The daily run for chosen funds and a price window only; returns the run report and a row per chosen fund.

    ``tickers`` (ticker) defaults to every fund of the raw fund list, the window to the two years
    up to ``as_of``; invalid tickers are left out.  Funds not chosen land nothing.  A fund's row
    holds the rows it landed per raw table, its responses in error, and its newest canonical bar
    (null without one); it is also written below ``reports/``.  A second run lands nothing.
    """
    spark, report, batch = lake.spark, RunReport(run_id=settings.run_id), f"b{uuid.uuid4().hex}"
    if tickers is None:
        tickers = lake.read_raw("raw_fund_list", schemas.RAW_FUND_LIST)
    chosen = tickers.select(clean_ticker(F.col("ticker")).alias("ticker")).where(is_valid_ticker(F.col("ticker"))).distinct()
    chosen = lake.write_table(f"reports/{settings.run_id}-{batch}-chosen", chosen)
    if price_window is None:
        price_window = (settings.as_of.replace(year=settings.as_of.year - 2, day=min(settings.as_of.day, 28)), settings.as_of)
    try:
        _refresh(lake, responses, settings, report, chosen, price_window, batch)
    except Exception:
        report.stop(DAILY_STAGES[1:])
    _write_report(lake, report)
    funds = _per_fund(lake, responses, chosen, batch)
    return report, lake.write_table(f"reports/{settings.run_id}-{batch}-funds", funds)


def _per_fund(lake: Lake, responses: DataFrame, chosen: DataFrame, batch: str) -> DataFrame:
    """One row per chosen ticker: rows landed in this batch, responses in error and the newest canonical bar."""
    counted = {"raw_quotes": "price_rows", "raw_distributions": "distribution_rows", "raw_fundamentals": "fundamentals_rows"}
    parts = [lake.read_batches(table, schemas.RAW[table], [batch] if batch in lake.batches(table) else []).select(
        "ticker", F.lit(name).alias("what")) for table, name in counted.items()]
    selected = landing.for_tickers(responses, chosen)
    parts += [failed_responses(selected, module).select("ticker", F.lit("errors").alias("what")) for module in MODULES]
    names = [*counted.values(), "errors"]
    counts = reduce(DataFrame.unionByName, parts).groupBy("ticker").agg(*(F.count_if(F.col("what") == n).alias(n) for n in names))
    newest = lake.read_canon("prices", schemas.CANON_PRICES).groupBy("ticker").agg(F.max(F.struct("trade_date", "close")).alias("last"))
    return (chosen.join(counts, "ticker", "left").join(newest, "ticker", "left").fillna(0, names)
            .select("ticker", *names, F.col("last.trade_date").alias("last_close_date"), F.col("last.close").alias("last_close")))


def previous_month(as_of: dt.date) -> str:
    first = as_of.replace(day=1)
    last = first - dt.timedelta(days=1)
    return f"{last.year:04d}-{last.month:02d}"


def monthly_refresh(lake: Lake, archives: DataFrame, fund_pages: DataFrame, responses: DataFrame,
                    settings: RunSettings, month: str | None = None) -> RunReport:
    """The monthly run: land one month of filings (default the previous month), run the daily refresh with the monthly tag.

    When the filings can't be landed the run stops there, so that no version is published
    and no write-once tag is spent without them.
    """
    month = month or previous_month(settings.as_of)
    report = RunReport(run_id=settings.run_id)
    try:
        report.add("land_filings", "ok", land_filings(lake, archives, settings.run_ts, month), count_filing_rejects(archives))
    except Exception:
        report.stop(["land_filings", *DAILY_STAGES])
        _write_report(lake, report)
        return report
    tag = f"data-v{month.replace('-', '.')}"
    tagged = RunSettings(**{**settings.__dict__, "monthly_tag": tag})
    return daily_refresh(lake, fund_pages, responses, tagged, report)
