"""Jobs over a lake: reruns change nothing, a failed gate publishes nothing, tags are write-once."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from fundlake.operators import landing
from fundlake.plans import refresh, runs
from fundlake.session import exists
from fundlake.sinks.lake import Lake
from fundlake.sources import exchange
from fundlake.streaming import quotes as stream_quotes
from fundlake.tables import read_table


def test_daily_dry_run_writes_nothing(spark, small_lake):
    lake = Lake.fresh(spark, "t-dry", history=small_lake)
    pages, qr = (read_table(spark, small_lake, n) for n in ("fund_list_responses", "quote_responses"))
    settings = refresh.RunSettings(as_of=runs.AS_OF, run_ts=runs.RUN_TS, universe_year=2025, run_id="dry", dry_run=True)
    report = refresh.daily_refresh(lake, pages, qr, settings)
    assert [s[0] for s in report.stages] == ["universe"]
    assert not exists(spark, lake.root)


def test_streamed_latest_bars_equal_batch(spark, small_lake, tmp_path):
    rq = read_table(spark, small_lake, "raw_quotes")
    feed = str(tmp_path / "feed")
    rq.repartition(5).write.parquet(feed)
    table = str(tmp_path / "latest")
    stream = spark.readStream.schema(rq.schema).option("maxFilesPerTrigger", 1).parquet(feed)
    stream_quotes.start_latest_prices(stream, table, str(tmp_path / "ckpt")).awaitTermination()
    got = sorted(tuple(r) for r in stream_quotes.read_latest_prices(spark, table).drop("ingested_at").collect())
    want = sorted(tuple(r) for r in runs.latest_prices(spark, small_lake).collect())
    assert got == want


def test_a_stopped_batch_leaves_the_live_prices_readable(spark, tmp_path, monkeypatch):
    """Invented closes of one fund; the second batch stops before its version is pointed to and comes again."""
    table = str(tmp_path / "live")

    def bars(close: float, hour: int):
        row = ("AAAA11", dt.date(2026, 6, 30), close, close, close, close, 1, dt.datetime(2026, 7, 1, hour))
        return spark.createDataFrame([row], "ticker string, trade_date date, open double, high double, low double, close double, "
                                            "volume bigint, ingested_at timestamp")

    def closes() -> list[float]:
        return [row.close for row in stream_quotes.read_latest_prices(spark, table).collect()]

    def stop(*_):
        raise OSError("made-up stop")

    assert stream_quotes.read_latest_prices(spark, table) is None
    merge, write = stream_quotes.latest_prices_writer(spark, table), stream_quotes.write_text
    merge(bars(1.0, 1), 0)
    monkeypatch.setattr(stream_quotes, "write_text", stop)
    with pytest.raises(OSError):
        merge(bars(2.0, 2), 1)
    assert closes() == [1.0]
    monkeypatch.setattr(stream_quotes, "write_text", write)
    for batch, (close, hour) in enumerate([(2.0, 2), (1.5, 1), (3.0, 3)], start=1):
        merge(bars(close, hour), batch)
    assert closes() == [3.0]


def test_price_window_rejects_an_invalid_requested_ticker(spark, small_lake):
    quotes = read_table(spark, small_lake, "raw_quotes")
    # A made-up request list with one malformed ticker.
    requested = spark.createDataFrame([(" qabc11 ",), ("QABC111",)], "ticker string")
    with pytest.raises(ValueError):
        landing.filter_price_window(quotes, requested, dt.date(2024, 6, 30), dt.date(2026, 6, 30))
    with pytest.raises(ValueError):
        landing.filter_price_window(quotes, ["QABC11", "BAD"], None, None)
    ok = spark.createDataFrame([(" qabc11 ",)], "ticker string")
    assert landing.filter_price_window(quotes, ok).where("ticker <> 'QABC11'").count() == 0


def test_monthly_run_stops_when_filings_fail(spark, small_lake):
    lake = Lake.fresh(spark, "t-monthly", history=small_lake)
    settings = refresh.RunSettings(runs.AS_OF, runs.RUN_TS, 2025, min_funds=1, run_id="broken")
    unreadable = spark.createDataFrame([(1,)], "archive_id bigint")
    report = refresh.monthly_refresh(lake, unreadable, read_table(spark, small_lake, "fund_list_responses"),
                                     read_table(spark, small_lake, "quote_responses"), settings)
    assert [s[1] for s in report.stages] == ["failed"] + ["skipped"] * len(refresh.DAILY_STAGES) and report.failure
    assert not exists(spark, lake.path("published"))


def test_rejects_are_stored_apart_from_accepted_lines(spark, small_lake):
    lake = Lake.fresh(spark, "t-apart")
    lines = exchange.classify_lines(read_table(spark, small_lake, "exchange_lines"))
    stored = lake.set_rejects_apart("lines", lines)
    rejected = spark.read.parquet(lake.path("classified", "lines", "outcome=rejected"))
    assert 0 < rejected.count() == lines.where("reject_reason IS NOT NULL").count()
    assert stored.where("outcome = 'accepted'").count() == lines.where("reject_reason IS NULL").count()


def test_fundamentals_landed_again_add_nothing_and_stages_are_timed(spark, small_lake):
    lake = Lake.fresh(spark, "t-again", history=small_lake)
    responses = read_table(spark, small_lake, "quote_responses")
    counts = [refresh.land_responses(lake, responses, "fundamentals")[0] for _ in range(2)]
    assert counts[0] > 0 and counts[1] == 0
    report = refresh.RunReport("timed")
    report.add("landing", "ok", 1, 0)
    (stage,) = json.loads(report.to_json())["stages"]
    assert stage["seconds"] >= 0 and stage["error"] is None
