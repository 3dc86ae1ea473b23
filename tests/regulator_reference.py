"""A plain-Python reading of regulator archives, used to cross-check the Spark scans.

It walks every archive on one machine with :mod:`zipfile` and string
operations, written from the filing rules alone, so it shares no code with
the library's scans.  It is only meant for the small sample lakes.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile

import pyarrow.parquet as pq

ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñ"
PLAIN = "aaaaaeeeeiiiiooooouuuucn"
_FOLD = str.maketrans(ACCENTED, PLAIN)


def _kept(name: str, loose: bool) -> bool:
    low = name.lower()
    if not low.endswith(".csv"):
        return False
    if "inf_mensal_fii" in low:
        return loose or any(s in low for s in ("geral", "complemento", "ativo_passivo"))
    return "inf_trimestral_fii_imovel_" in low and "contrato" not in low and "inquilino" not in low


def _decode(data: bytes) -> str:
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return data.decode("latin-1")
    return text[1:] if text.startswith("﻿") else text


def members(folder: str):
    """(archive_id, member, member_position, text) of every kept member."""
    table = pq.read_table(f"{folder}/filing_archives.parquet").to_pylist()
    for row in table:
        content = row["content"]
        if zipfile.is_zipfile(io.BytesIO(content)):
            archive = zipfile.ZipFile(io.BytesIO(content))
            for pos, info in enumerate(archive.infolist()):
                if not info.is_dir() and _kept(info.filename, False):
                    yield row["archive_id"], info.filename, pos, _decode(archive.read(info))
        elif _kept(row["file_name"], True):
            yield row["archive_id"], row["file_name"], 0, _decode(content)


def lenient_cells(line: str) -> list[str]:
    """Cells of a line with lazy quoting, one character at a time (state: start, plain, quoted, after-quote)."""
    cells, cur, state = [], [], "start"
    for ch in line:
        if state == "start":
            if ch == '"':
                state = "quoted"
            elif ch == ";":
                cells.append("")
            else:
                cur.append(ch)
                state = "plain"
        elif state == "plain":
            if ch == ";":
                cells.append("".join(cur))
                cur, state = [], "start"
            else:
                cur.append(ch)
        elif state == "quoted":
            if ch == '"':
                state = "after_quote"
            else:
                cur.append(ch)
        else:  # a quote was seen inside a quoted cell
            if ch == ";":
                cells.append("".join(cur))
                cur, state = [], "start"
            elif ch == '"':
                cur.append('"')
                state = "quoted"
            else:
                cur.extend(['"', ch])
                state = "quoted"
    cells.append("".join(cur))
    return cells


def rows(folder: str):
    """(archive_id, member, member_position, row_number, header, cells, quoted) of every line."""
    for archive_id, member, pos, text in members(folder):
        lines = [ln for ln in re.split(r"\r\n|\n|\r", text) if ln.strip() != ""]
        if not lines:
            continue
        header = lenient_cells(lines[0]) if '"' in lines[0] else lines[0].split(";")
        for n, line in enumerate(lines, start=1):
            quoted = '"' in line
            yield archive_id, member, pos, n, header, lenient_cells(line) if quoted else line.split(";"), quoted


def normalise(h: str) -> str:
    h = h.strip().lstrip("﻿").strip().lower().translate(_FOLD)
    return h.replace("-", "_").replace(" ", "_")


def _field(names: list[str], cells: list[str], aliases: tuple[str, ...]) -> str | None:
    """The trimmed cell under the last header naming the field; '' for a short row; None without such a header."""
    hits = [i for i, n in enumerate(names) if n in aliases]
    if not hits:
        return None
    i = hits[-1]
    return cells[i].strip() if i < len(cells) else ""


def parse_date(text: str | None) -> dt.date | None:
    if text is None:
        return None
    t = text.strip()
    for pattern, build in (
        (r"(\d{4})-(\d{2})-(\d{2})", lambda m: (int(m[1]), int(m[2]), int(m[3]))),
        (r"(\d{2})/(\d{2})/(\d{4})", lambda m: (int(m[3]), int(m[2]), int(m[1]))),
        (r"(\d{2})/(\d{4})", lambda m: (int(m[2]), int(m[1]), 1)),
        (r"(\d{4})-(\d{2})", lambda m: (int(m[1]), int(m[2]), 1)),
    ):
        m = re.fullmatch(pattern, t)
        if m:
            try:
                return dt.date(*build(m))
            except ValueError:
                return None
    return None


def number(text: str | None) -> float | None:
    if text is None:
        return None
    t = text.strip().replace(".", "").replace(",", ".")
    if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", t):
        return None
    return float(t)


def percentage(text: str | None) -> float | None:
    n = number(text)
    return None if n is None else (n / 100.0 if abs(n) > 1 else n)


CNPJ = ("cnpj_fundo", "cnpj_fundo_classe", "cnpj")
REFERENCE = ("data_referencia", "data_competencia")


def _digits(text: str | None) -> str:
    return re.sub(r"[^0-9]", "", text or "")


def fund_registry(folder: str) -> list[tuple]:
    out = []
    for archive_id, member, _, n, header, cells, _ in rows(folder):
        low = member.lower()
        if n < 2 or "inf_mensal_fii_geral" not in low:
            continue
        names = [normalise(h) for h in header]

        def f(*aliases):
            return _field(names, cells, aliases) or ""

        cnpj = _digits(_field(names, cells, CNPJ))
        ref = parse_date(_field(names, cells, REFERENCE))
        if cnpj == "" or ref is None:
            continue
        isin = f("codigo_isin", "isin")
        m = re.fullmatch(r"BR([A-Z]{4})CTF\d+", isin.upper())
        out.append((archive_id, n, cnpj, ref, f("nome_fundo_classe", "nome_fundo", "denom_social"), isin,
                    m[1] + "11" if m else "", f("mandato"), f("segmento_atuacao", "segmento"),
                    f("mercado_negociacao_bolsa") in ("S", "s")))
    return out


def property_vacancy(folder: str) -> list[tuple]:
    out = []
    for archive_id, member, _, n, header, cells, _ in rows(folder):
        if n < 2 or "inf_trimestral_fii_imovel_" not in member.lower():
            continue
        names = [normalise(h) for h in header]
        cnpj = _digits(_field(names, cells, CNPJ))
        ref = parse_date(_field(names, cells, ("data_referencia",)))
        if cnpj == "" or ref is None:
            continue
        out.append((archive_id, n, cnpj, ref, _field(names, cells, ("nome_imovel",)) or "",
                    _field(names, cells, ("classe",)) or "",
                    *[percentage(_field(names, cells, (c,))) for c in (
                        "percentual_vacancia", "percentual_inadimplencia", "percentual_receitas_fii",
                        "percentual_locado", "percentual_vendido")]))
    return out


def locale_numbers(folder: str) -> list[tuple]:
    """Complement rows without a double quote (those are left open)."""
    out = []
    for archive_id, member, _, n, header, cells, quoted in rows(folder):
        if n < 2 or quoted or "complemento" not in member.lower():
            continue
        names = [normalise(h) for h in header]

        def cell(c):
            return _field(names, cells, (c,))

        invest = number(cell("total_numero_cotistas"))
        out.append((archive_id, member, n, number(cell("valor_ativo")), number(cell("patrimonio_liquido")),
                    None if invest is None else int(invest), percentage(cell("percentual_dividend_yield_mes"))))
    return out


def filing_rejects(folder: str) -> list[tuple]:
    out = []
    for archive_id, member, _, n, header, cells, _ in rows(folder):
        names = [normalise(h) for h in header]
        has_keys = any(x in names for x in CNPJ) and any(x in names for x in REFERENCE)
        if n == 1:
            if not has_keys:
                out.append((archive_id, member, None, "missing_key_header"))
            continue
        if not has_keys:
            continue
        if _digits(_field(names, cells, CNPJ)) == "":
            out.append((archive_id, member, n, "empty_cnpj"))
        elif parse_date(_field(names, cells, REFERENCE)) is None:
            out.append((archive_id, member, n, "bad_reference_date"))
    return out


def _label(text: str, rules, empty: str, default: str) -> str:
    t = text.translate(_FOLD).strip().lower()
    if t == "":
        return empty
    for words, label in rules:
        if any(w in t for w in words):
            return label
    return default


SEGMENTS = [(("log",), "logistic"), (("shopping", "varejo"), "retail"), (("laje", "escritorio", "corpor"), "office"),
            (("titulo", "valor", "papel", "cri"), "paper"), (("hibr", "multi"), "hybrid"),
            (("fundo de fundo", "fof"), "fof"), (("hospital", "saude"), "healthcare"), (("residen",), "residential")]
MANDATES = [(("titulo", "valor", "papel"), "paper"), (("hibr",), "hybrid"), (("fundo",), "fof")]


def regulator_labels(folder: str) -> list[tuple]:
    texts = {(r[8], r[7]) for r in fund_registry(folder)}
    return [(s, m, _label(s, SEGMENTS, "", "other"), _label(m, MANDATES, "", "brick")) for s, m in texts]
