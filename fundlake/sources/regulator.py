"""Regulator filings: ZIP archives of ';'-separated CSV members and loose CSV files.

An archive cannot be split, so the only Python step, :func:`scan_members`,
runs on the executors as ``mapInArrow``, one archive at a time: it picks
members by name, unzips and decodes them (UTF-8 when the whole member is valid
UTF-8, else Latin-1), works out once per member where each field's column is,
and splits lines into cells.  Everything after that (number and date typing,
consolidation, lineage) is native Spark expressions and aggregates.  An
archive or member that can't be read gives one row that says so, and the scan
goes on.

Spark's own CSV reader is not used: across files it binds columns by
position, and header order drifts between years.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.functions import (
    br_integer,
    br_number,
    br_percentage,
    clean_ticker,
    cnpj_digits,
    is_valid_ticker,
    parse_regulator_date,
    regulator_mandate,
    regulator_segment,
    ticker_from_isin,
    trim_space,
)
from fundlake.functions.classify import ACCENTED, PLAIN

# Member-name markers (matched on the lower-cased name).
MONTHLY_MARKER = "inf_mensal_fii"
MONTHLY_SECTIONS = ("geral", "complemento", "ativo_passivo")
REGISTRY_MARKER = "inf_mensal_fii_geral"
PROPERTY_MARKER = "inf_trimestral_fii_imovel_"
PROPERTY_EXCLUDED = ("contrato", "inquilino")
PROPERTY_SECTION = "imovel"

# Header aliases per field (normalised header names), as the filings spell them.
KEY_ALIASES = {
    "cnpj": ("cnpj_fundo", "cnpj_fundo_classe", "cnpj"),
    "reference": ("data_referencia", "data_competencia"),
}
MONTHLY_ALIASES = {
    "ticker": ("codigo_b3", "codigo_negociacao", "ticker"),
    "name": ("nome_fundo_classe", "nome_fundo", "denom_social"),
    "isin": ("codigo_isin", "isin"),
    "mandate": ("mandato",),
    "segment": ("segmento_atuacao", "segmento"),
    "listed": ("mercado_negociacao_bolsa",),
    "administrator": ("nome_administrador", "administrador"),
    "num_investors": ("total_numero_cotistas", "numero_cotistas", "num_cotistas"),
    "valor_ativo": ("valor_ativo",),
    "equity_total": ("patrimonio_liquido", "patrimonio_total"),
    "shares_outstanding": ("cotas_emitidas", "quantidade_cotas_emitidas"),
    "nav_per_share": ("valor_patrimonial_cotas", "valor_patrimonial_cota"),
    "dividend_yield_month": ("percentual_dividend_yield_mes",),
    "amortization_month": ("percentual_amortizacao_cotas_mes",),
    "vacancy_physical": ("percentual_vacancia", "percentual_imoveis_ocupados_fisicamente", "percentual_ocupacao_fisica"),
    "vacancy_financial": ("percentual_imoveis_ocupados_financeiramente", "percentual_ocupacao_financeira"),
    "real_estate_total": ("direitos_bens_imoveis",),
    "total_investido": ("total_investido",),
}
PROPERTY_ALIASES = {
    "cnpj": KEY_ALIASES["cnpj"],
    "reference": ("data_referencia",),
    "property_name": ("nome_imovel",),
    "property_class": ("classe",),
    "vacancy": ("percentual_vacancia",),
    "delinquency": ("percentual_inadimplencia",),
    "revenue_share": ("percentual_receitas_fii",),
    "leased": ("percentual_locado",),
    "sold": ("percentual_vendido",),
}
# Fields read from each monthly section; a loose file of unknown section fills only equity.
SECTION_FIELDS = {
    "geral": ("ticker", "name", "isin", "mandate", "segment", "listed", "administrator"),
    "complemento": ("num_investors", "valor_ativo", "equity_total", "shares_outstanding", "nav_per_share",
                    "dividend_yield_month", "amortization_month", "vacancy_physical", "vacancy_financial"),
    "ativo_passivo": ("real_estate_total", "total_investido"),
    "": ("equity_total",),
}
# Fields whose presence in a loose file's header names its section, first match winning.
SECTION_HINTS = [
    ("geral", ("listed", "isin", "administrator")),
    ("complemento", ("num_investors", "nav_per_share", "dividend_yield_month")),
    ("ativo_passivo", ("real_estate_total", "total_investido")),
]

ROW_SCHEMA = T.StructType([
    T.StructField("archive_id", T.LongType()),
    T.StructField("member", T.StringType()),
    T.StructField("member_position", T.IntegerType()),
    T.StructField("row_number", T.LongType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("names", T.ArrayType(T.StringType())),
    T.StructField("section", T.StringType()),
    T.StructField("positions", T.ArrayType(T.IntegerType())),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("damage", T.StringType()),
])
ARROW_SCHEMA = pa.schema([
    ("archive_id", pa.int64()), ("member", pa.string()), ("member_position", pa.int32()), ("row_number", pa.int64()),
    ("header", pa.list_(pa.string())), ("names", pa.list_(pa.string())), ("section", pa.string()),
    ("positions", pa.list_(pa.int32())), ("cells", pa.list_(pa.string())), ("damage", pa.string()),
])
# What zipfile raises for a damaged, truncated, encrypted or unknown kind of member.
UNREADABLE = (zipfile.BadZipFile, zlib.error, EOFError, OSError, NotImplementedError, RuntimeError, ValueError)
_HEADER_FOLD = str.maketrans(ACCENTED + "- ", PLAIN + "__")


def member_kind(name: str, loose: bool) -> str | None:
    """'monthly', 'property' or None (skipped) for a member name."""
    low = name.lower()
    if not low.endswith(".csv"):
        return None
    if MONTHLY_MARKER in low and (loose or any(s in low for s in MONTHLY_SECTIONS)):
        return "monthly"
    if PROPERTY_MARKER in low and not any(x in low for x in PROPERTY_EXCLUDED):
        return "property"
    return None


def decode_member(data: bytes) -> str:
    """UTF-8 when the whole member is valid UTF-8 (a leading BOM dropped), else Latin-1."""
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return data.decode("latin-1")
    return text[1:] if text.startswith("﻿") else text


_LINE_BREAK = re.compile(r"\r\n|\n|\r")


def split_quoted(line: str, sep: str = ";") -> list[str]:
    """Cells of one line read with lenient quoting, as lazy-quote CSV readers do.

    A cell that starts with a quote runs to the next quote followed by the
    separator or the end of the line; a doubled quote inside it is one quote,
    and any other quote inside it is kept as it is.  Quotes inside a cell that
    does not start with one are plain characters.  A cell never continues on
    the next line, so rows stay one per line.
    """
    cells: list[str] = []
    i, n = 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            parts: list[str] = []
            while True:
                j = line.find('"', i)
                if j < 0:
                    parts.append(line[i:])
                    cells.append("".join(parts))
                    return cells
                parts.append(line[i:j])
                i = j + 1
                if i < n and line[i] == '"':
                    parts.append('"')
                    i += 1
                elif i >= n:
                    cells.append("".join(parts))
                    return cells
                elif line[i] == sep:
                    cells.append("".join(parts))
                    i += 1
                    break
                else:
                    parts.append('"')
        else:
            j = line.find(sep, i)
            if j < 0:
                cells.append(line[i:])
                return cells
            cells.append(line[i:j])
            i = j + 1


def split_lines(text: str) -> Iterator[list[str]]:
    """Rows of ';'-separated cells, one per non-blank line (CR, LF or CRLF breaks)."""
    for line in _LINE_BREAK.split(text):
        if not line.strip():
            continue
        yield split_quoted(line) if '"' in line else line.split(";")


def _members(file_name: str, content: bytes, marker: str) -> Iterator[tuple[str, int, bool, bytes, str | None]]:
    """(name, position, loose, bytes, damage) of the members whose name contains ``marker``."""
    def wanted(name: str, loose: bool) -> bool:
        return marker in name.lower() and member_kind(name, loose) is not None

    if content[:4] != b"PK\x03\x04" and not zipfile.is_zipfile(io.BytesIO(content)):
        if wanted(file_name, True):
            yield file_name, 0, True, content, None
        return
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except UNREADABLE:
        yield file_name, 0, False, b"", "unreadable_archive"
        return
    for pos, info in enumerate(archive.infolist()):
        if info.is_dir() or not wanted(info.filename, False):
            continue
        try:
            data = archive.read(info)
        except UNREADABLE:
            yield info.filename, pos, False, b"", "unreadable_member"
            continue
        yield info.filename, pos, False, data, None


def normalise_header(text: str) -> str:
    """Trim, drop a BOM, lower-case, fold accents, '-' and space to '_'."""
    return text.strip().removeprefix("\ufeff").strip().lower().translate(_HEADER_FOLD)


def field_positions(names: list[str], aliases: dict[str, tuple[str, ...]]) -> list[int | None]:
    """Per field, the 1-based position of the rightmost header that names it, or None."""
    return [max((i for i, name in enumerate(names, start=1) if name in spelled), default=None) for spelled in aliases.values()]


def member_section(member: str, loose: bool, present: set[str]) -> str:
    """The section an archive member's name gives, or a loose file's columns; '' when unknown."""
    low = member.lower()
    if PROPERTY_MARKER in low:
        return PROPERTY_SECTION
    if loose:
        return next((s for s, fields in SECTION_HINTS if present.intersection(fields)), "")
    return next((s for s in MONTHLY_SECTIONS if s in low), "")


def _explode_archives(aliases: dict[str, tuple[str, ...]], marker: str, chunk_rows: int = 20_000) -> Callable:
    def chunk(fixed: dict, first_row: int, cells: list[list[str]]) -> pa.RecordBatch:
        """A batch of lines; what all lines of a member share is stated once and repeated by Arrow."""
        n = len(cells)
        same = pa.array([0] * n, pa.int32())
        columns = {name: pa.array([value], ARROW_SCHEMA.field(name).type).take(same) for name, value in fixed.items()}
        columns["row_number"] = pa.array(range(first_row, first_row + n), pa.int64())
        columns["cells"] = pa.array(cells, pa.list_(pa.string()))
        return pa.RecordBatch.from_arrays([columns[name] for name in ARROW_SCHEMA.names], schema=ARROW_SCHEMA)

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                archive_id, file_name, content = (batch.column(c)[i].as_py() for c in range(3))
                for member, pos, loose, data, damage in _members(file_name, content, marker):
                    fixed = {"archive_id": archive_id, "member": member, "member_position": pos, "damage": damage}
                    if damage:
                        yield pa.RecordBatch.from_pylist([fixed], schema=ARROW_SCHEMA)
                        continue
                    lines: list[list[str]] = []
                    first_row = 1
                    for cells in split_lines(decode_member(data)):
                        if "header" not in fixed:
                            names = [normalise_header(h) for h in cells]
                            positions = field_positions(names, aliases)
                            present = {f for f, p in zip(aliases, positions) if p}
                            fixed |= {"header": cells, "names": names, "positions": positions,
                                      "section": member_section(member, loose, present)}
                        lines.append(cells)
                        if len(lines) == chunk_rows:
                            yield chunk(fixed, first_row, lines)
                            first_row += chunk_rows
                            lines = []
                    if lines:
                        yield chunk(fixed, first_row, lines)

    return explode


ALL_ALIASES = {**KEY_ALIASES, **MONTHLY_ALIASES}


def scan_members(archives: DataFrame, aliases: dict[str, tuple[str, ...]] = ALL_ALIASES, marker: str = "") -> DataFrame:
    """Every line of the members whose lower-cased name contains ``marker``, the header line (row 1) included.

    ``positions`` holds, in the order of ``aliases``, where each field's column
    is.  An unreadable archive or member gives one row with ``damage`` set and
    no row number.  Other members are not unzipped.
    """
    spread = archives.select("archive_id", "file_name", "content").repartition("archive_id")
    return spread.mapInArrow(_explode_archives(aliases, marker), ROW_SCHEMA)


def scan_zipped_csv(archives: DataFrame) -> DataFrame:
    """Positioned data rows (row_number 2 onward) of header-bound text cells."""
    return scan_members(archives).where(F.col("row_number") >= 2).select(
        "archive_id", "member", "member_position", "row_number", "header", "cells"
    )


def conform_headers(archives: DataFrame, aliases: dict[str, tuple[str, ...]] = ALL_ALIASES, marker: str = "") -> DataFrame:
    """Lines of :func:`scan_members` with one trimmed text column per field (absent column or short row: '').

    Adds ``has_<field>`` flags telling whether the file has a column for the
    field.  ``section`` is the monthly section named by an archive member's
    name, inferred from the columns for a loose file, or 'imovel' for property
    members.
    """
    at = {f: F.get("positions", F.lit(i)) for i, f in enumerate(aliases)}
    return scan_members(archives, aliases, marker).select(
        "*",
        *[trim_space(F.coalesce(F.get("cells", p - 1), F.lit(""))).alias(f) for f, p in at.items()],
        *[p.isNotNull().alias(f"has_{f}") for f, p in at.items()],
    )


def classify_rows(archives: DataFrame, marker: str = "") -> DataFrame:
    """Conformed rows with the typed key and a reject reason (NULL when the row can be keyed).

    Reasons: missing_key_header (the file has no CNPJ or no date column; one
    row per member, row_number NULL), empty_cnpj (no digit in the CNPJ cell),
    bad_reference_date (not yyyy-MM-dd, dd/MM/yyyy, MM/yyyy or yyyy-MM), and
    unreadable_archive or unreadable_member for damaged files (row_number NULL).
    """
    conformed = conform_headers(archives, marker=marker)
    cnpj = cnpj_digits(F.col("cnpj"))
    ref = parse_regulator_date(F.col("reference"))
    missing_header = ~(F.col("has_cnpj") & F.col("has_reference"))
    reason = (
        F.when(F.col("damage").isNotNull(), F.col("damage"))
        .when(missing_header, F.lit("missing_key_header"))
        .when(cnpj == "", F.lit("empty_cnpj"))
        .when(ref.isNull(), F.lit("bad_reference_date"))
    )
    return conformed.select("*", cnpj.alias("cnpj_id"), ref.alias("reference_date"), reason.alias("reject_reason"))


def filing_rejects(classified: DataFrame) -> DataFrame:
    """The rows and files of :func:`classify_rows` that cannot be keyed, with file, row and reason.

    A file without key columns is one reject, not one for each of its rows.
    """
    of_file = F.col("reject_reason") == "missing_key_header"
    rejected = F.col("damage").isNotNull() | F.when(of_file, F.col("row_number") == 1).otherwise(F.col("row_number") >= 2)
    return classified.where(F.col("reject_reason").isNotNull() & rejected).select(
        "archive_id", "member", F.when(~of_file, F.col("row_number")).alias("row_number"), F.col("reject_reason").alias("reason")
    )


def quarantine_filing_rejects(archives: DataFrame) -> DataFrame:
    """Filing rows and files that cannot be keyed, with file, row and reason."""
    return filing_rejects(classify_rows(archives))


def keyed_rows(archives: DataFrame, marker: str = "") -> DataFrame:
    """Data rows that can be keyed (CNPJ digits and a reference date)."""
    return classify_rows(archives, marker).where((F.col("row_number") >= 2) & F.col("reject_reason").isNull())


def scan_fund_registry(archives: DataFrame) -> DataFrame:
    """One registry row per keyed data row of the monthly 'geral' members; no consolidation."""
    return registry_rows(classify_rows(archives, REGISTRY_MARKER))


# What registry rows and their rejects are made of; the raw headers and cells are not.
REGISTRY_COLUMNS = ["archive_id", "member", "row_number", "damage", "cnpj_id", "reference_date", "reject_reason",
                    "name", "isin", "mandate", "segment", "listed"]


def registry_rows(classified: DataFrame) -> DataFrame:
    """Registry rows of :func:`classify_rows` output over the monthly 'geral' members."""
    return classified.where((F.col("row_number") >= 2) & F.col("reject_reason").isNull()).select(
        "archive_id", "row_number",
        F.col("cnpj_id").alias("cnpj"),
        F.col("reference_date").alias("reference_month"),
        "name", "isin",
        ticker_from_isin(F.col("isin")).alias("ticker"),
        "mandate", "segment",
        F.col("listed").isin("S", "s").alias("listed"),
    )


def classify_regulator_funds(archives: DataFrame) -> DataFrame:
    """Each distinct (segment text, mandate text) of registry rows with its labels."""
    texts = scan_fund_registry(archives).select(F.col("segment").alias("segment_text"), F.col("mandate").alias("mandate_text")).distinct()
    return texts.select(
        "segment_text", "mandate_text",
        regulator_segment(F.col("segment_text")).alias("segment"),
        regulator_mandate(F.col("mandate_text")).alias("mandate"),
    )


def scan_property_vacancy(archives: DataFrame) -> DataFrame:
    """One row per keyed property line of quarterly filings, with five ratios."""
    conformed = conform_headers(archives, PROPERTY_ALIASES, PROPERTY_MARKER)
    cnpj = cnpj_digits(F.col("cnpj"))
    ref = parse_regulator_date(F.col("reference"))
    good = conformed.where((F.col("row_number") >= 2) & (cnpj != "") & ref.isNotNull())
    return good.select(
        "archive_id", "row_number", cnpj.alias("cnpj"), ref.alias("reference_quarter"),
        "property_name", "property_class",
        *[br_percentage(F.col(c)).alias(c) for c in ("vacancy", "delinquency", "revenue_share", "leased", "sold")],
    )


def clean_locale_numbers(archives: DataFrame) -> DataFrame:
    """Measure cells of monthly complement members typed as numbers, integers and percentages."""
    aliases = {
        "valor_ativo": ("valor_ativo",),
        "patrimonio_liquido": ("patrimonio_liquido",),
        "total_numero_cotistas": ("total_numero_cotistas",),
        "percentual_dividend_yield_mes": ("percentual_dividend_yield_mes",),
    }
    conformed = conform_headers(archives, aliases, "complemento").where(F.col("row_number") >= 2)

    def cell(name: str) -> Column:
        return F.when(F.col(f"has_{name}"), F.col(name))

    return conformed.select(
        "archive_id", "member", "row_number",
        br_number(cell("valor_ativo")).alias("assets_total"),
        br_number(cell("patrimonio_liquido")).alias("equity_total"),
        br_integer(cell("total_numero_cotistas")).alias("num_investors"),
        br_percentage(cell("percentual_dividend_yield_mes")).alias("dividend_yield_month"),
    )


def source_row() -> Column:
    """The raw pieces of one CSV row that its audit payload is built from."""
    return F.struct("member", "row_number", "names", "header", "cells")


def lineage(src: Column | None = None) -> Column:
    """The audit payload of one CSV row: source file, row number, raw header and values by normalised header.

    ``src`` is a :func:`source_row` struct; by default the row's own columns.
    """
    def part(name: str) -> Column:
        return F.col(name) if src is None else src.getField(name)

    names = part("names")
    return F.struct(
        part("member").alias("source_file"),
        part("row_number").alias("row_number"),
        F.map_from_arrays(names, part("header")).alias("headers"),
        F.map_from_arrays(
            names,
            F.transform(F.sequence(F.lit(1), F.greatest(F.size(names), F.lit(1))), lambda i: F.coalesce(F.try_element_at(part("cells"), i), F.lit(""))),
        ).alias("values"),
    )


def attach_lineage(archives: DataFrame) -> DataFrame:
    """Each keyed regulator row with its audit payload as JSON text."""
    rows = keyed_rows(archives)
    return rows.select(
        "archive_id", "member", "row_number", "section",
        F.col("cnpj_id").alias("cnpj"), F.col("reference_date").alias("reference_month"),
        F.to_json(lineage()).alias("payload"),
    )


def _first(value: Column, order: Column, present: Column) -> Column:
    """The value of the first row (by ``order``) where ``present`` holds."""
    return F.min(F.when(present, F.struct(order.alias("o"), value.alias("v")))).getField("v")


def _last(value: Column, order: Column, present: Column) -> Column:
    """The value of the last row (by ``order``) where ``present`` holds; works for map values too."""
    return F.max_by(F.when(present, value), F.when(present, order))


def consolidate_filings(archives: DataFrame) -> DataFrame:
    """One monthly filing row per (cnpj, exact reference date) in the raw filings shape.

    A later archive restates an earlier one: for each field the newest archive
    (greatest ``archive_id``) that has a value wins, so sections that arrive in
    separate files still meet in one row.  Within an archive, rows are ordered by
    (member_position, row_number) and the first non-empty value wins, read only
    from the section that carries it.  ``listed`` and each section's audit payload
    come from the last row of the newest archive that has them.  The ticker comes
    from the first 'geral' row, newest archive first, that yields
    one: its own valid ticker, else the ticker of the first non-empty ISIN.
    ``assets_total`` is whichever of valor_ativo and total_investido comes first.
    """
    rows = keyed_rows(archives, MONTHLY_MARKER).where(F.col("section") != PROPERTY_SECTION)
    sec = F.col("section")

    def in_section(field: str) -> Column:
        return sec.isin(*[s for s, fields in SECTION_FIELDS.items() if field in fields])

    numbers = {
        "num_investors": br_integer, "equity_total": br_number, "shares_outstanding": br_number,
        "nav_per_share": br_number, "dividend_yield_month": br_percentage, "amortization_month": br_percentage,
        "vacancy_physical": br_percentage, "vacancy_financial": br_percentage, "real_estate_total": br_number,
        "total_investido": br_number,
    }
    texts = ["name", "isin", "segment", "mandate", "administrator"]
    own_ticker = clean_ticker(F.col("ticker"))
    # Each cell is typed once per row; a value only counts when its section carries the field.
    typed = rows.select(
        F.col("cnpj_id").alias("cnpj"),
        F.col("reference_date").alias("reference_month"),
        sec.alias("section"),
        F.struct((-F.col("archive_id")).alias("newest"), "member_position", "row_number").alias("o"),
        F.struct("archive_id", "member_position", "row_number").alias("last"),
        F.when((sec == "geral") & is_valid_ticker(own_ticker), own_ticker).alias("own_ticker"),
        F.when((sec == "geral") & (F.col("isin") != ""), F.col("isin")).alias("any_isin"),
        *[F.when(in_section(t) & (F.col(t) != ""), F.col(t)).alias(t) for t in texts],
        F.when((sec == "geral") & F.col("has_listed"), F.col("listed").isin("S", "s")).alias("listed"),
        *[F.when(in_section(f), fn(F.col(f))).alias(f) for f, fn in numbers.items()],
        F.when(sec == "complemento", br_number(F.col("valor_ativo")))
        .when(sec == "ativo_passivo", br_number(F.col("total_investido"))).alias("assets_total"),
        source_row().alias("src"),
    )
    o = F.col("o")

    def first(c: str) -> Column:
        return _first(F.col(c), o, F.col(c).isNotNull())

    agg = typed.groupBy("cnpj", "reference_month").agg(
        F.min(F.when(F.col("own_ticker").isNotNull(), F.struct(o.alias("o"), F.col("own_ticker").alias("v")))).alias("own"),
        F.min(F.when(F.col("any_isin").isNotNull(), F.struct(o.alias("o"), F.col("any_isin").alias("v")))).alias("first_isin"),
        first("name").alias("name"),
        first("isin").alias("isin"),
        first("segment").alias("segment_text"),
        first("mandate").alias("mandate_text"),
        first("administrator").alias("administrator"),
        _last(F.col("listed"), F.col("last"), F.col("listed").isNotNull()).alias("listed"),
        *[first(f).alias(f) for f in numbers if f != "total_investido"],
        first("assets_total").alias("assets_total"),
        first("total_investido").alias("financial_asset_total"),
        *[_last(F.col("src"), F.col("last"), F.col("section") == s).alias(f"src_{s}") for s in MONTHLY_SECTIONS],
    )
    isin_ticker = ticker_from_isin(F.col("first_isin.v"))
    isin_wins = (isin_ticker != "") & (F.col("own").isNull() | (F.col("first_isin.o") < F.col("own.o")))
    ticker = F.when(isin_wins, isin_ticker).otherwise(F.coalesce(F.col("own.v"), F.lit("")))
    # {"records": {"<section>": <row audit>, ...}} assembled from each section's audit JSON.
    # Only the kept row of each section is turned into JSON, after the aggregate.
    entries = [F.when(F.col(f"src_{s}").isNotNull(), F.concat(F.lit(f'"{s}":'), F.to_json(lineage(F.col(f"src_{s}")))))
               for s in MONTHLY_SECTIONS]
    payload = F.concat(F.lit('{"records":{'), F.concat_ws(",", *entries), F.lit("}}"))
    return agg.select(
        "cnpj", ticker.alias("ticker"), "reference_month",
        F.coalesce(F.col("name"), F.lit("")).alias("name"),
        F.coalesce(F.col("isin"), F.lit("")).alias("isin"),
        regulator_segment(F.coalesce(F.col("segment_text"), F.lit(""))).alias("segment"),
        regulator_mandate(F.coalesce(F.col("mandate_text"), F.lit(""))).alias("mandate"),
        F.coalesce(F.col("administrator"), F.lit("")).alias("administrator"),
        "listed", "num_investors", "assets_total", "equity_total", "shares_outstanding", "nav_per_share",
        "dividend_yield_month", "amortization_month", "vacancy_physical", "vacancy_financial",
        "real_estate_total", "financial_asset_total",
        payload.alias("payload"),
    )
