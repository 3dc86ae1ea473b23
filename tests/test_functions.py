"""Cleaning and classification expressions on hand-written values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fundlake.functions import (
    br_integer,
    br_number,
    br_percentage,
    clean_ticker,
    distribution_event_id,
    distribution_kind,
    format_g12,
    is_valid_ticker,
    parse_regulator_date,
    parse_vendor_date,
    regulator_mandate,
    regulator_segment,
    ticker_from_isin,
    vendor_mandate,
    vendor_segment,
)


def one_column(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_tickers(spark):
    values = ["XPLG11", "  hglg11 ", "abc123", "AAA111", "", "XPLG 11", "QABC11F", "QABCD1", None]
    cleaned = one_column(spark, values, clean_ticker)
    valid = one_column(spark, values, lambda c: is_valid_ticker(clean_ticker(c)))
    assert cleaned[:2] == ["XPLG11", "HGLG11"]
    assert valid == [True, True, False, False, False, False, False, False, False]


def test_ticker_from_isin(spark):
    got = one_column(spark, ["BRXPLGCTF005", " brhglgctf004 ", "", "BR0H6PCTF001", "BRXRKACT", None], ticker_from_isin)
    assert got == ["XPLG11", "HGLG11", "", "", "", ""]


def test_locale_numbers(spark):
    assert one_column(spark, ["1.234,56", "98.50", "1d", "", None], br_number) == [1234.56, 9850.0, None, None, None]
    assert one_column(spark, ["12,7", "-12,7"], br_integer) == [12, -12]
    assert one_column(spark, ["3,50", "1,00", "0,76", "-2,00"], br_percentage) == [0.035, 1.0, 0.76, -0.02]


def test_dates(spark):
    reg = one_column(spark, ["02/2026", "2026-02-30", "2026-03", "15/01/2026", "N/D"], parse_regulator_date)
    assert reg == [dt.date(2026, 2, 1), None, dt.date(2026, 3, 1), dt.date(2026, 1, 15), None]
    vendor = one_column(
        spark,
        ["2025-12-30T22:00:00-03:00", "2024-08-18T03:00:00.000Z", "30/12/2025", "0000-00-00", "", "2026", "2026-02"],
        parse_vendor_date,
    )
    assert vendor == [dt.date(2025, 12, 31), dt.date(2024, 8, 18), dt.date(2025, 12, 30), None, None, None, None]


def test_segments(spark):
    assert one_column(spark, ["Escritórios", "Papel/CRI", "Imóveis Industriais e Logística", "", None, "Outros"], vendor_segment) == [
        "paper", "paper", "logistic", "other", "other", "other",
    ]
    assert one_column(spark, ["paper", "office", "hybrid"], vendor_mandate) == ["paper", "brick", "hybrid"]
    assert one_column(spark, ["Escritórios", "Híbrido", "HÍBRIDO", "", "Títulos e Valores Mobiliários"], regulator_segment) == [
        "office", "hybrid", "other", "", "paper",
    ]
    assert one_column(spark, ["Títulos e Valores Mobiliários", "Híbrido", "Fundo de Fundos", "Renda", ""], regulator_mandate) == [
        "paper", "hybrid", "fof", "brick", "",
    ]


def test_distribution_kinds(spark):
    labels = ["AMORTIZAÇÃO", " amortizacao ", "JCP", "SUBSCRIÇÃO", "", None, "Rendimento", "RIGHTS"]
    assert one_column(spark, labels, distribution_kind) == [
        "amortization", "amortization", "dividend", "rights", "dividend", "dividend", "dividend", "rights",
    ]


def test_g12_and_event_id(spark):
    assert one_column(spark, [0.75, 12.0, 1.55, 0.1 + 0.2, 1e-5, 123456789012345.0], format_g12, "double") == [
        "0.75", "12", "1.55", "0.3", "1e-05", "1.23456789012e+14",
    ]
    df = spark.createDataFrame(
        [("AAAA11", dt.date(2026, 1, 15), None, "dividend", 0.75, None)],
        "t string, ex date, pay date, kind string, amount double, source string",
    )
    eid = df.select(distribution_event_id(F.col("t"), F.col("ex"), F.col("pay"), F.col("kind"), F.col("amount"), F.col("source"))).first()[0]
    assert eid == "AAAA11:2026-01-15::dividend:0.75:unknown"


def test_event_id_amount_matches_printf_g12_at_the_edges(spark):
    from fundlake.functions import distribution_event_id

    vals = [0.75, 12.0, 0.1 + 0.2, 1234567.891, 1e-7, 0.0001, 123456789012345.0, 1e16, 0.000012345678901234,
            2.5e-5, 100000000000.0, 999999999999.5, -0.5, 0.0, 1.0000000000005]
    df = spark.createDataFrame([(v,) for v in vals], "amount double")
    eid = distribution_event_id(F.lit("QABC11"), F.lit(dt.date(2026, 1, 2)), F.lit(None).cast("date"), F.lit("dividend"),
                                F.col("amount"), F.lit(None).cast("string"))
    for r in df.select("amount", eid.alias("id")).collect():
        assert r["id"] == f"QABC11:2026-01-02::dividend:{'%.12g' % r['amount']}:unknown"
