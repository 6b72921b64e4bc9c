"""Declared schemas of the bronze and silver layers and the six extract feeds.

Every column is nullable; nothing is inferred.  Bronze tables keep the types of the source
systems, silver tables add ``dwh_create_date`` and convert keys and datetimes to dates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

#: Longest value a typed string column may hold (the source systems' NVARCHAR(50)).
MAX_STRING_LENGTH = 50

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
LAYERS = (BRONZE, SILVER)


def _schema(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


BRONZE_SCHEMAS: dict[str, StructType] = {
    "crm_cust_info": _schema(
        ("cst_id", LongType()),
        ("cst_key", StringType()),
        ("cst_firstname", StringType()),
        ("cst_lastname", StringType()),
        ("cst_marital_status", StringType()),
        ("cst_gender", StringType()),
        ("cst_create_date", DateType()),
    ),
    "crm_prd_info": _schema(
        ("prd_id", LongType()),
        ("prd_key", StringType()),
        ("prd_nm", StringType()),
        ("prd_cost", IntegerType()),
        ("prd_line", StringType()),
        ("prd_start_dt", TimestampNTZType()),
        ("prd_end_dt", TimestampNTZType()),
    ),
    "crm_sales_details": _schema(
        ("sls_ord_num", StringType()),
        ("sls_prd_key", StringType()),
        ("sls_cust_id", LongType()),
        ("sls_order_dt", IntegerType()),
        ("sls_ship_dt", IntegerType()),
        ("sls_due_dt", IntegerType()),
        ("sls_sales", IntegerType()),
        ("sls_quantity", IntegerType()),
        ("sls_price", IntegerType()),
    ),
    "erp_cust_az12": _schema(
        ("cid", StringType()),
        ("bdate", DateType()),
        ("gen", StringType()),
    ),
    "erp_loc_a101": _schema(
        ("cid", StringType()),
        ("cntry", StringType()),
    ),
    "erp_px_cat_g1v2": _schema(
        ("id", StringType()),
        ("cat", StringType()),
        ("subcat", StringType()),
        ("maintenance", StringType()),
    ),
}

AUDIT_COLUMN = StructField("dwh_create_date", TimestampNTZType(), True)


#: Per table, the silver rule's column changes: new types, and columns added after another.
SILVER_TYPE_CHANGES: dict[str, dict[str, DataType]] = {
    "crm_prd_info": {"prd_start_dt": DateType(), "prd_end_dt": DateType()},
    "crm_sales_details": {"sls_order_dt": DateType(), "sls_ship_dt": DateType(), "sls_due_dt": DateType()},
}
SILVER_ADDED_COLUMNS: dict[str, dict[str, StructField]] = {
    "crm_prd_info": {"prd_id": StructField("cat_id", StringType(), True)},
}


def silver_schema(table: str, bronze: StructType) -> StructType:
    """The silver layout of ``table`` given its bronze layout: the same columns, with the
    rule's type changes and added columns, all nullable, then ``dwh_create_date``."""
    changes = SILVER_TYPE_CHANGES.get(table, {})
    added = SILVER_ADDED_COLUMNS.get(table, {})
    fields: list[StructField] = []
    for f in bronze.fields:
        fields.append(StructField(f.name, changes.get(f.name, f.dataType), True))
        if f.name in added:
            fields.append(added[f.name])
    fields.append(AUDIT_COLUMN)
    return StructType(fields)


SILVER_SCHEMAS: dict[str, StructType] = {t: silver_schema(t, s) for t, s in BRONZE_SCHEMAS.items()}

TABLE_ORDER = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
)


@dataclass(frozen=True)
class Feed:
    """One extract file type: where its lines come from and which bronze table it fills."""

    file_suffix: str
    table: str

    @property
    def file_base_name(self) -> str:
        return self.file_suffix.rsplit("/", 1)[-1]

    @property
    def schema(self) -> StructType:
        return BRONZE_SCHEMAS[self.table]


# The six extract files in load order: the three CRM feeds, then the three ERP feeds.
FEEDS: tuple[Feed, ...] = (
    Feed("/source_crm/cust_info.csv", "crm_cust_info"),
    Feed("/source_crm/prd_info.csv", "crm_prd_info"),
    Feed("/source_crm/sales_details.csv", "crm_sales_details"),
    Feed("/source_erp/CUST_AZ12.csv", "erp_cust_az12"),
    Feed("/source_erp/LOC_A101.csv", "erp_loc_a101"),
    Feed("/source_erp/PX_CAT_G1V2.csv", "erp_px_cat_g1v2"),
)
FEEDS_BY_TABLE = {f.table: f for f in FEEDS}

QUARANTINE_SCHEMA = _schema(
    ("run_id", StringType()),
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("line", StringType()),
    ("reason", StringType()),
)

AUDIT_SCHEMA = _schema(
    ("run_id", StringType()),
    ("layer", StringType()),
    ("table_name", StringType()),
    ("status", StringType()),
    ("rows_written", LongType()),
    ("duration_seconds", LongType()),
    ("error_message", StringType()),
    ("started_at", TimestampNTZType()),
    ("error_number", StringType()),
    ("error_state", StringType()),
)

REPORT_SCHEMA = _schema(
    ("check_name", StringType()),
    ("table_name", StringType()),
    ("violations", LongType()),
    ("passed", BooleanType()),
)
