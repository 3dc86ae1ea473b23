"""Segment, mandate and distribution-kind labels from free text.

Rules are ordered lists of (substrings, label); the first rule with a
substring found in the text wins.  They are folded into one ``CASE WHEN``
expression, so classification is a native column expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlake.functions.identifiers import trim_space

# Vendor sector text (trimmed, lower-cased) to segment, in rule order.
VENDOR_SEGMENT_RULES: list[tuple[tuple[str, ...], str]] = [
    (("log", "industrial"), "logistic"),
    (("lajes", "office", "corp"), "office"),
    (("shop", "retail", "varejo"), "retail"),
    (("papel", "paper", "cri", "recebív"), "paper"),
    (("híbrid", "hibrid", "hybrid", "diversif"), "hybrid"),
    (("fundo de fund", "fof"), "fof"),
    (("residen",), "residential"),
    (("saúde", "saude", "health", "hospital"), "healthcare"),
]
# Vendor segments that are also the fund's mandate; any other segment is 'brick'.
VENDOR_MANDATE_SEGMENTS = ("paper", "fof", "hybrid")

# Regulator segment text (accent-folded, trimmed, lower-cased) to segment, in rule order.
REGULATOR_SEGMENT_RULES: list[tuple[tuple[str, ...], str]] = [
    (("log",), "logistic"),
    (("shopping", "varejo"), "retail"),
    (("laje", "escritorio", "corpor"), "office"),
    (("titulo", "valor", "papel", "cri"), "paper"),
    (("hibr", "multi"), "hybrid"),
    (("fundo de fundo", "fof"), "fof"),
    (("hospital", "saude"), "healthcare"),
    (("residen",), "residential"),
]
# Regulator mandate text (accent-folded, trimmed, lower-cased) to mandate, in rule order.
REGULATOR_MANDATE_RULES: list[tuple[tuple[str, ...], str]] = [
    (("titulo", "valor", "papel"), "paper"),
    (("hibr",), "hybrid"),
    (("fundo",), "fof"),
]

# Lower-case accented letters and the plain letters they fold to.
ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñ"
PLAIN = "aaaaaeeeeiiiiooooouuuucn"

# Whole distribution labels (trimmed, upper-cased) that are not dividends.
AMORTIZATION_LABELS = ("AMORTIZATION", "AMORTIZACAO", "AMORTIZAÇÃO")
RIGHTS_LABELS = ("RIGHTS", "SUBSCRICAO", "SUBSCRIÇÃO")


def fold_accents(col: Column) -> Column:
    """Fold the lower-case accented letters to plain ones; upper case is left as is."""
    return F.translate(col, ACCENTED, PLAIN)


def apply_rules(text: Column, rules: Sequence[tuple[Sequence[str], str]], empty: str, default: str) -> Column:
    """First-match substring classification of an already normalised text."""
    expr = F.when(F.coalesce(text, F.lit("")) == "", F.lit(empty))
    for needles, label in rules:
        cond = None
        for needle in needles:
            hit = text.contains(needle)
            cond = hit if cond is None else (cond | hit)
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def vendor_segment(sector: Column, rules=VENDOR_SEGMENT_RULES) -> Column:
    """Segment of a vendor sector text; empty or NULL text is 'other'."""
    return apply_rules(F.lower(trim_space(sector)), rules, "other", "other")


def vendor_mandate(segment: Column) -> Column:
    """The segment when it is a mandate of its own, else 'brick'."""
    return F.when(segment.isin(*VENDOR_MANDATE_SEGMENTS), segment).otherwise(F.lit("brick"))


def _regulator_text(col: Column) -> Column:
    return F.lower(trim_space(fold_accents(col)))


def regulator_segment(text: Column, rules=REGULATOR_SEGMENT_RULES) -> Column:
    """Segment of a regulator segment text; empty text stays ''."""
    return apply_rules(_regulator_text(text), rules, "", "other")


def regulator_mandate(text: Column, rules=REGULATOR_MANDATE_RULES) -> Column:
    """Mandate of a regulator mandate text; empty text stays ''."""
    return apply_rules(_regulator_text(text), rules, "", "brick")


def distribution_kind(label: Column) -> Column:
    """'amortization', 'rights' or 'dividend' from a whole distribution label."""
    norm = F.upper(trim_space(label))
    return (
        F.when(norm.isin(*AMORTIZATION_LABELS), F.lit("amortization"))
        .when(norm.isin(*RIGHTS_LABELS), F.lit("rights"))
        .otherwise(F.lit("dividend"))
    )
