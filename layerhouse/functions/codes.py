"""Code standardisation: map short source codes to readable labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Label for any code that is missing or not recognised; never NULL.
UNKNOWN = "n/a"

# CRM marital status codes and their labels.
MARITAL_STATUS_CODES = {"M": "MARRIED", "S": "SINGLE"}

# CRM gender codes and their labels (the CRM spells labels in upper case).
GENDER_CODES = {"F": "FEMALE", "M": "MALE"}

# CRM product line codes and their labels.
PRODUCT_LINE_CODES = {"M": "MOUNTAIN", "R": "ROAD", "S": "OTHER", "T": "TOURING"}

# ERP gender spellings folded to one label each (the ERP spells labels in title case).
ERP_GENDER_CODES = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}

# ERP country codes replaced by country names; other values pass through trimmed.
COUNTRY_CODES = {"DE": "Germany", "US": "United States", "USA": "United States"}


def trim_spaces(col: Column | str) -> Column:
    """Remove U+0020 spaces at both ends; tabs and no-break spaces are kept."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def decode(col: Column | str, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Look up ``upper(trim(col))`` in ``mapping``; anything else, NULL included, gives ``default``."""
    code = F.upper(trim_spaces(col))
    expr = None
    for key, label in mapping.items():
        expr = F.when(code == key, label) if expr is None else expr.when(code == key, label)
    return expr.otherwise(F.lit(default))


def standardize_country(col: Column | str, fold_case: bool = True) -> Column:
    """Replace country codes by names, blank or NULL by ``n/a``; keep any other value, trimmed.

    ``fold_case`` also maps lower-case codes such as ``de``, as a case-insensitive source
    collation would.
    """
    trimmed = trim_spaces(col)
    code = F.upper(trimmed) if fold_case else trimmed
    expr = F.when(trimmed.isNull() | (trimmed == ""), F.lit(UNKNOWN))
    for key, name in COUNTRY_CODES.items():
        expr = expr.when(code == key, name)
    return expr.otherwise(trimmed)
