"""Column expressions that clean and classify source values.

Each function takes and returns a :class:`pyspark.sql.Column`, built only from
Spark's native functions so that it stays inside whole-stage code generation.
"""

from fundlake.functions.classify import (
    distribution_kind,
    fold_accents,
    regulator_mandate,
    regulator_segment,
    vendor_mandate,
    vendor_segment,
)
from fundlake.functions.dates import parse_regulator_date, parse_vendor_date, utc_day, utc_day_of_epoch
from fundlake.functions.event_ids import distribution_event_id, format_g12
from fundlake.functions.identifiers import clean_ticker, cnpj_digits, is_valid_ticker, ticker_from_isin, trim_space
from fundlake.functions.numbers import br_integer, br_number, br_percentage

__all__ = [
    "br_integer", "br_number", "br_percentage", "clean_ticker", "cnpj_digits",
    "distribution_event_id", "distribution_kind", "fold_accents", "format_g12",
    "is_valid_ticker", "parse_regulator_date", "parse_vendor_date", "regulator_mandate",
    "regulator_segment", "ticker_from_isin", "trim_space", "utc_day", "utc_day_of_epoch",
    "vendor_mandate", "vendor_segment",
]
