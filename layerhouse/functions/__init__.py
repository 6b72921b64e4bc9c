"""Column expressions for the cleansing rules.

Each function takes and returns ``Column`` objects built from Spark built-ins only, so every
rule stays inside whole-stage code generation and can be combined in one projection.
"""

from layerhouse.functions.codes import (
    COUNTRY_CODES,
    ERP_GENDER_CODES,
    GENDER_CODES,
    MARITAL_STATUS_CODES,
    PRODUCT_LINE_CODES,
    decode,
    standardize_country,
    trim_spaces,
)
from layerhouse.functions.dates import as_timestamp, date_from_key, date_key_malformed
from layerhouse.functions.keys import category_id, match_key, product_code, strip_prefix
from layerhouse.functions.measures import repaired_price, repaired_sales, sales_inconsistent

__all__ = [
    "COUNTRY_CODES",
    "ERP_GENDER_CODES",
    "GENDER_CODES",
    "MARITAL_STATUS_CODES",
    "PRODUCT_LINE_CODES",
    "as_timestamp",
    "category_id",
    "date_from_key",
    "date_key_malformed",
    "decode",
    "match_key",
    "product_code",
    "repaired_price",
    "repaired_sales",
    "sales_inconsistent",
    "standardize_country",
    "strip_prefix",
    "trim_spaces",
]
