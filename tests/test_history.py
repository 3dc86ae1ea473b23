"""Reports over whole histories, against day-by-day readings of the sample lakes and hand-worked cases."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from fundlake.operators import canon, history
from fundlake.plans import runs
from fundlake.sources import exchange
from fundlake.tables import read_table


def days(*numbers: int) -> list[dt.date]:
    return [dt.date(2026, 3, n) for n in numbers]


@pytest.mark.parametrize("lake", ["sf0.001", "odd"])
def test_total_return_equals_a_walk_over_the_days(spark, data_root_dir, lake):
    folder = f"{data_root_dir}/{lake}"
    bars, cash = defaultdict(dict), defaultdict(list)
    for r in canon.canon_prices(read_table(spark, folder, "raw_quotes")).collect():
        if r.close is not None and r.close > 0:
            bars[r.ticker][r.trade_date] = r.close
    for r in canon.canon_distributions(read_table(spark, folder, "raw_distributions")).collect():
        if r.kind in ("dividend", "amortization"):
            cash[r.ticker].append((r.ex_date, r.amount_per_share))
    want = {}
    for ticker, closes in bars.items():
        before, index = None, 100.0
        for at in sorted(closes):
            paid = sum(amount for ex, amount in cash[ticker] if before and before < ex <= at)
            if before:
                index *= (closes[at] + paid) / closes[before]
            want[ticker, at], before = (closes[at], paid, index), at
    got = {(r.ticker, r.trade_date): tuple(r)[2:] for r in runs.total_return_history(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for k in want for a, b in zip(got[k], want[k]))


@pytest.mark.parametrize("lake", ["sf0.001", "odd"])
def test_gaps_equal_a_walk_over_the_market_days(spark, data_root_dir, lake):
    folder = f"{data_root_dir}/{lake}"
    own = defaultdict(set)
    for r in read_table(spark, folder, "raw_quotes").select("ticker", "trade_date").distinct().collect():
        own[r.ticker].add(r.trade_date)
    offered = {(r.ticker, r.trade_date) for r in exchange.scan_fixed_width_quotes(read_table(spark, folder, "exchange_lines")).collect()}
    market, want = sorted(set().union(*own.values())), []
    for ticker, present in own.items():
        run = []
        for at in market:
            if not min(present) <= at <= max(present):
                continue
            if at not in present:
                run.append(at)
            elif run:
                want.append((ticker, run[0], run[-1], len(run), sum((ticker, d) in offered for d in run)))
                run = []
    assert sorted(map(tuple, runs.price_gaps(spark, folder).collect())) == sorted(want)


def test_a_gap_spans_days_without_a_market_and_counts_offers_once(spark):
    quotes = spark.createDataFrame([("AAAA11", d) for d in days(2, 3, 4, 9, 10)] + [("BBBB11", d) for d in days(3, 3, 10)],
                                   "ticker string, trade_date date")
    offers = spark.createDataFrame([("BBBB11", d) for d in days(2, 4, 4, 5, 10)], "ticker string, trade_date date")
    assert [tuple(r) for r in history.price_gaps(quotes, offers).collect()] == [("BBBB11", *days(4, 9), 2, 1)]


def test_calendar_keeps_dates_still_to_come(spark):
    ex, record, paid = days(5, 6, 20)
    events = spark.createDataFrame(
        [("AAAA11", ex, record, paid, "b"), ("AAAA11", ex, None, paid, "a"), ("BBBB11", paid, None, None, None)],
        "ticker string, ex_date date, record_date date, payment_date date, source string")
    got = history.distribution_calendar(events, record).collect()
    assert sorted((r.ticker, r.event_date, r.kind, r.source or "") for r in got) == [
        ("AAAA11", "2026-03-06", "record", "b"), ("AAAA11", "2026-03-20", "payment", "a"), ("BBBB11", "2026-03-20", "ex", "")]
    assert len({r.id for r in got}) == 3


def test_property_vacancy_follows_the_newest_archive(spark):
    quarter = dt.date(2026, 3, 31)
    lines = spark.createDataFrame(
        [(1, "7", quarter, 0.9, 0.9, 1.0), (2, "7", quarter, 0.5, None, 0.25), (2, "7", quarter, 0.1, 0.2, 0.75),
         (2, "7", quarter, 0.6, None, None), (2, "8", quarter, 0.3, None, 0.0)],
        "archive_id bigint, cnpj string, reference_quarter date, vacancy double, delinquency double, revenue_share double")
    filings = spark.createDataFrame(
        [("7", "AAAA11", quarter, 1), ("7", "", dt.date(2026, 4, 1), 2)], "cnpj string, ticker string, reference_month date, ingested_at int")
    got = {r.cnpj: r for r in history.fund_property_vacancy(lines, filings).collect()}
    assert (got["7"].ticker, got["7"].properties, got["7"].vacancy_max) == ("AAAA11", 3, 0.6)
    assert math.isclose(got["7"].vacancy, 0.2) and math.isclose(got["7"].delinquency, 0.2)
    assert (got["8"].ticker, got["8"].vacancy) == (None, None)
