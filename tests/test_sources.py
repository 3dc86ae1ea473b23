"""Scans of vendor JSON, exchange fixed-width lines and regulator archives.

All funds, figures and files here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import io
import json
import zipfile

import pytest

from fundlake.sources import exchange, regulator, vendor

INGESTED = dt.datetime(2026, 3, 9, 18, 30)
RESPONSES = "response_id bigint, ticker string, module string, body string, ingested_at timestamp"


def answer(spark, module, **results):
    """One saved response per ticker; a result of None stands for an empty answer."""
    rows = [(i, ticker, module, json.dumps({"results": [] if result is None else [result]}), INGESTED)
            for i, (ticker, result) in enumerate(results.items())]
    return spark.createDataFrame(rows, RESPONSES)


@pytest.mark.parametrize(("sector", "segment"), [
    ("Shoppings", "retail"), ("Lajes Corporativas / Escritórios", "office"), ("Fundo de Fundos", "fof"), ("?", "other")])
def test_sector_of_a_listed_fund(spark, sector, segment):
    body = json.dumps({"stocks": [{"stock": "wxyz11 ", "name": "Wxyz", "sector": sector}, {"stock": "W", "sector": sector}]})
    pages = spark.createDataFrame([(9, 4, body, INGESTED)], "response_id bigint, page bigint, body string, ingested_at timestamp")
    assert [(r.ticker, r.name, r.segment) for r in vendor.scan_fund_list(pages).collect()] == [("WXYZ11", "Wxyz", segment)]


def test_bars_take_the_requested_ticker_and_zero_for_gaps(spark):
    noon = int(dt.datetime(2026, 2, 27, 12, tzinfo=dt.timezone.utc).timestamp())
    bars = {"symbol": "ELSE11", "historicalDataPrice": [{"date": noon, "close": 7.25, "volume": 3}, {"date": noon}, {"close": 1.0}]}
    found = vendor.scan_price_history(answer(spark, "history", wxyz11=bars, OPQR11=None)).collect()
    assert sorted((r.ticker, r.trade_date, r.open, r.close, r.volume) for r in found) == [
        ("WXYZ11", dt.date(2026, 2, 27), 0.0, 0.0, 0), ("WXYZ11", dt.date(2026, 2, 27), 0.0, 7.25, 3)]


def test_distribution_without_rate_counts_as_zero(spark):
    events = [{"label": "AMORTIZAÇÃO", "lastDatePrior": "14/02/2026"}, {"rate": 3.5, "label": "RENDIMENTO", "lastDatePrior": "soon"},
              {"rate": 0.0125, "label": "", "lastDatePrior": "2026-02-13", "recordDate": "2026-02-13T23:30:00-03:00"}]
    found = vendor.scan_distributions(answer(spark, "dividends", WXYZ11={"dividendsData": {"cashDividends": events}})).collect()
    assert {(r.ex_date.day, r.record_date and r.record_date.day, r.kind, r.amount) for r in found} == {
        (14, None, "amortization", 0.0), (13, 14, "dividend", 0.0125)}
    assert all("null" not in r.event_id for r in found)


def test_zero_statistics_are_unknown(spark):
    rows = answer(spark, "fundamentals", WXYZ11={"financialData": {"totalAssets": 0}}, OPQR11=None,
                  STUV11={"defaultKeyStatistics": {"bookValue": 11.5}})
    assert {r.ticker: (r.as_of, r.nav_per_share, r.assets_total) for r in vendor.scan_fundamentals(rows).collect()} == {
        "WXYZ11": (INGESTED.date(), None, None), "STUV11": (INGESTED.date(), 11.5, None)}
    assert [(r.ticker, r.reason) for r in vendor.response_errors(rows, "fundamentals").collect()] == [("OPQR11", "empty_results")]


# First column (from 1), width and text of the fields of a quote record; money is in cents.
QUOTE = {"kind": (1, 2, "01"), "day": (3, 8, "20260227"), "paper": (13, 12, "WXYZ11"), "open": (57, 13, "725"),
         "high": (70, 13, "731"), "low": (83, 13, "719"), "close": (109, 13, "730"), "volume": (153, 18, "4400")}


def record(**changes: str) -> bytes:
    text = ""
    for name, (start, width, value) in QUOTE.items():
        value = changes.get(name, value)
        text = text.ljust(start - 1) + (value.rjust(width, "0") if start > 50 else value.ljust(width))
    return text.ljust(245).encode("latin-1")


@pytest.mark.parametrize(("line", "reason"), [
    (record(), None), (record(day="20261301"), "bad_date"), (record(high="7,31"), "bad_number"), (record()[:-100], "short_record")])
def test_quote_records_and_rejects(spark, line, reason):
    lines = spark.createDataFrame([(1, "day.txt", bytearray(line)), (2, "day.txt", bytearray(record(paper="WXYZ3"))),
                                   (3, "day.txt", bytearray(record(kind="99")))], "line_id bigint, file_name string, line binary")
    bars = [(r.ticker, r.open, r.high, r.low, r.close, r.volume) for r in exchange.scan_fixed_width_quotes(lines).collect()]
    assert bars == ([] if reason else [("WXYZ11", 7.25, 7.31, 7.19, 7.3, 4400)])
    assert [(r.line_id, r.reject_reason) for r in exchange.quarantine_rejects(lines).collect()] == [(1, reason)]


KEYS = {"CNPJ_Fundo_Classe": "33.444.555/0001-66", "Data_Referencia": "2026-02-01"}


def member(*rows: dict, encoding: str = "utf-8") -> bytes:
    """A CSV member with the columns of its first row."""
    return "".join(";".join(cells) + "\r\n" for cells in (rows[0], *(row.values() for row in rows))).encode(encoding)


def archives(spark, **files):
    """Each file a ZIP archive of members, or the bytes of a loose CSV file."""
    rows = []
    for i, (name, content) in enumerate(files.items()):
        if isinstance(content, dict):
            packed = io.BytesIO()
            with zipfile.ZipFile(packed, "w") as archive:
                for part, data in content.items():
                    archive.writestr(f"inf_{part}.csv", data)
            rows.append((i, f"{name}.zip", bytearray(packed.getvalue())))
        else:
            rows.append((i, f"{name}.csv", bytearray(content)))
    return spark.createDataFrame(rows, "archive_id bigint, file_name string, content binary")


def test_sections_of_a_filing_meet_in_one_row(spark):
    general = KEYS | {"Nome_Fundo_Classe": "Fundo Três Rios", "Codigo_ISIN": "BRWXYZCTF008", "Mercado_Negociacao_Bolsa": "S"}
    measures = KEYS | {"Total_Numero_Cotistas": "1.204", "Patrimonio_Liquido": "88.000,50", "Valor_Patrimonial_Cotas": ""}
    later = measures | {"Total_Numero_Cotistas": "9", "Valor_Patrimonial_Cotas": "10,25"}
    filed = archives(spark, inf_mensal_fii_2026={"mensal_fii_geral_2026": member(general, encoding="latin-1"),
                                                 "mensal_fii_complemento_2026": member(measures, later)})
    found = regulator.consolidate_filings(filed).collect()
    assert [(r.cnpj, r.ticker, r.name, r.num_investors, r.equity_total, r.nav_per_share) for r in found] == [
        ("33444555000166", "WXYZ11", "Fundo Três Rios", 1204, 88000.5, 10.25)]


def test_rows_without_keys_are_set_apart(spark):
    general = KEYS | {"Nome_Fundo_Classe": "A"}
    filed = archives(spark, inf_mensal_fii_geral_2026=member(general, general | {"CNPJ_Fundo_Classe": " "}, general | {"Data_Referencia": "?"}),
                     inf_mensal_fii_geral_2025=member({"CNPJ_Fundo_Classe": "1", "Valor_Ativo": "2"}))
    assert [r.name for r in regulator.scan_fund_registry(filed).collect()] == ["A"]
    assert {(r.row_number, r.reason) for r in regulator.quarantine_filing_rejects(filed).collect()} == {
        (3, "empty_cnpj"), (4, "bad_reference_date"), (None, "missing_key_header")}


def test_property_lines(spark):
    line = KEYS | {"Classe": "Loja", "Nome_Imovel": "Rua 7", "Percentual_Vacancia": "12,5", "Percentual_Locado": "87,5"}
    filed = archives(spark, inf_trimestral_fii_2026={"trimestral_fii_imovel_2026": member(line)})
    assert [(r.property_class, r.vacancy, r.leased) for r in regulator.scan_property_vacancy(filed).collect()] == [("Loja", 0.125, 0.875)]


def test_a_restated_archive_wins_with_its_payload(spark):
    first = KEYS | {"Patrimonio_Liquido": "640,00", "Total_Numero_Cotistas": "31"}
    restated = KEYS | {"Patrimonio_Liquido": "655,00", "Total_Numero_Cotistas": ""}
    filed = archives(spark, a={"mensal_fii_complemento_2026": member(first)}, b={"mensal_fii_complemento_2026": member(restated)},
                     c={"mensal_fii_geral_2026": member(KEYS | {"Nome_Fundo": "Fundo Ilha"})})
    (row,) = regulator.consolidate_filings(filed).collect()
    assert (row.equity_total, row.num_investors, row.name) == (655.0, 31, "Fundo Ilha")
    payload = json.loads(row.payload)["records"]
    assert payload["complemento"]["values"]["patrimonio_liquido"] == "655,00" and "geral" in payload


def test_damaged_archives_are_rejects_and_the_others_go_on(spark):
    # Deliberately damaged: one archive is cut off, one member's bytes no longer match its checksum.
    good = member(KEYS | {"Nome_Fundo": "Fundo Duna"})
    filed = archives(spark, cut={"mensal_fii_geral_2024": good}, flipped={"mensal_fii_geral_2025": good, "mensal_fii_geral_2026": good})
    rows = [list(r) for r in filed.collect()]
    rows[0][2] = rows[0][2][:60]
    rows[1][2] = rows[1][2].replace(b"Duna", b"Dama", 1)
    damaged = spark.createDataFrame(rows, filed.schema)
    assert [r.name for r in regulator.scan_fund_registry(damaged).collect()] == ["Fundo Duna"]
    assert {(r.archive_id, r.member, r.row_number, r.reason) for r in regulator.quarantine_filing_rejects(damaged).collect()} == {
        (0, "cut.zip", None, "unreadable_archive"), (1, "inf_mensal_fii_geral_2025.csv", None, "unreadable_member")}


def test_conformed_headers_find_renamed_and_missing_columns(spark):
    filed = archives(spark, inf_mensal_fii_x=member({"CNPJ": "7", " Data-Competência ": "2026-05", "ISIN": " BR1 "}))
    (row,) = regulator.conform_headers(filed).where("row_number = 2").collect()
    assert (row.cnpj, row.reference, row.isin, row.name, row.has_name, row.section) == ("7", "2026-05", "BR1", "", False, "geral")
