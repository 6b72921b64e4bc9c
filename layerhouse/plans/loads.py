"""Warehouse jobs: layer tables, bronze load, silver load and the full refresh.

Every table is replaced whole through ``Warehouse.publish`` (write a new version, validate,
then swap the catalog location), so a rerun never adds duplicates and a failed load leaves
the previously published contents in place.  Each table load and each layer gets an audit
row, appended when the layer finishes or fails; the first failure stops the job.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from layerhouse.plans import gold, quality
from layerhouse.plans.audit import FAILED, SUCCEEDED, TOO_MANY_REJECTS, AuditEntry, LoadProblem, Stopwatch, problem_of, record
from layerhouse.plans.silver import build_silver, product_keys
from layerhouse.plans.warehouse import OPS, Warehouse, new_version
from layerhouse.schemas import (
    BRONZE,
    BRONZE_SCHEMAS,
    FEEDS,
    GOLD,
    QUARANTINE_SCHEMA,
    REPORT_SCHEMA,
    SILVER,
    SILVER_SCHEMAS,
    TABLE_ORDER,
    Feed,
    silver_schema,
)
from layerhouse.sources.feeds import REJECTED, TARGET, rejected_rows, route_lines

Clock = str | dt.datetime | dt.date

QUARANTINE_TABLE = "quarantine"
LOADED, SKIPPED = "loaded", "skipped"


class LoadError(RuntimeError):
    """A load step failed; the job stopped after recording it."""


def new_run_id() -> str:
    return "run-" + new_version()


# ---------------------------------------------------------------------- layer tables


def create_layer_tables(warehouse: Warehouse, bronze_schemas: dict[str, StructType] | None = None) -> DataFrame:
    """Create the layers if missing and (re)create all twelve tables empty.

    ``bronze_schemas`` gives the bronze layouts (default: the declared ones); the silver
    layouts follow from them by the silver rules.  Returns one row per column of each table
    as the catalog now declares it: ``layer``, ``table_name``, ``position`` (1-based),
    ``column_name``, ``data_type``.
    """
    bronze_schemas = bronze_schemas or BRONZE_SCHEMAS
    silver_schemas = {t: silver_schema(t, bronze_schemas[t]) for t in TABLE_ORDER}
    warehouse.create_layers()
    layouts = [
        (layer, table, schemas[table])
        for layer, schemas in ((BRONZE, bronze_schemas), (SILVER, silver_schemas))
        for table in TABLE_ORDER
    ]
    warehouse.create_empty(layouts)
    listing = []
    for layer, table, _ in layouts:
        for pos, (name, dtype) in enumerate(warehouse.columns(layer, table), start=1):
            listing.append((layer, table, pos, name, dtype))
    schema = "layer STRING, table_name STRING, position INT, column_name STRING, data_type STRING"
    return warehouse.spark.createDataFrame(listing, schema)


# ------------------------------------------------------------------------ bronze load

FEED_RESULT_SCHEMA = StructType(
    [
        StructField("feed", StringType()),
        StructField("target_table", StringType()),
        StructField("status", StringType()),
        StructField("lines_read", LongType()),
        StructField("rows_loaded", LongType()),
        StructField("rows_rejected", LongType()),
    ]
)


@dataclass
class FeedResult:
    feed: str
    target_table: str
    status: str
    lines_read: int = 0
    rows_loaded: int = 0
    rows_rejected: int = 0
    error: str | None = None
    problem: LoadProblem | None = None

    def row(self) -> tuple:
        return (self.feed, self.target_table, self.status, self.lines_read, self.rows_loaded, self.rows_rejected)


def _stage_feeds(warehouse: Warehouse, lines: DataFrame, feeds: tuple[Feed, ...]) -> tuple[str, dict[str, tuple[int, int]]]:
    """Parse and write the lines of all feeds in one pass, a folder per table and one for rejects.

    Returns the folder and each table's accepted and rejected lines, counted while writing.
    The tables' files also hold the other tables' columns, all NULL, which take no space.
    """
    path = warehouse.version_path(BRONZE, "feeds")
    counts = []
    for feed in feeds:
        rejected = (F.col(TARGET) == REJECTED) & F.col("file_name").endswith(feed.file_suffix)
        counts += [F.count_if(F.col(TARGET) == feed.table).alias(feed.table), F.count_if(rejected).alias(f"{feed.table}_rejected")]
    obs = Observation()
    route_lines(lines, feeds).observe(obs, *counts).write.partitionBy(TARGET).parquet(path)
    return path, {feed.table: (int(obs.get[feed.table]), int(obs.get[f"{feed.table}_rejected"])) for feed in feeds}


def _publish_feed(warehouse: Warehouse, feed: Feed, path: str, loaded: int, rejected: int, max_errors: int | None) -> FeedResult:
    """Point one bronze table at its staged rows, unless it has too many rejected lines."""
    if max_errors is not None and rejected > max_errors:
        message = f"{feed.file_base_name}: {rejected} rejected lines exceed the limit of {max_errors}"
        return FeedResult(feed.file_base_name, feed.table, FAILED, loaded + rejected, 0, rejected, message, TOO_MANY_REJECTS)
    if loaded:
        warehouse.commit(BRONZE, feed.table, f"{path}/{TARGET}={feed.table}", feed.schema, loaded)
    else:
        warehouse.publish(BRONZE, feed.table, warehouse.spark.createDataFrame([], feed.schema), feed.schema)
    return FeedResult(feed.file_base_name, feed.table, LOADED, loaded + rejected, loaded, rejected)


def load_bronze(
    warehouse: Warehouse,
    lines: DataFrame,
    run_id: str | None = None,
    max_errors: int | None = 10,
    feeds: tuple[Feed, ...] = FEEDS,
) -> list[FeedResult]:
    """Reload the bronze tables from the raw extract lines, which are read once for all feeds.

    The tables are then published feed by feed, in order.  A feed with more than
    ``max_errors`` rejected lines (no limit when None) fails and loads nothing; every later
    feed is skipped.  Earlier feeds stay loaded.  The rejected lines of the feeds that were
    tried go to the quarantine table.  One audit row per loaded or failed feed and one for
    the layer are appended; reading and parsing count in the layer's duration only.
    """
    run_id = run_id or new_run_id()
    results: list[FeedResult] = []
    entries: list[AuditEntry] = []
    layer_clock = Stopwatch()
    failure: str | None = None
    path, counts = None, {}
    for feed in feeds:
        if failure is not None:
            results.append(FeedResult(feed.file_base_name, feed.table, SKIPPED))
            continue
        clock = Stopwatch()
        try:
            if path is None:
                path, counts = _stage_feeds(warehouse, lines, feeds)
                clock = Stopwatch()
            result = _publish_feed(warehouse, feed, path, *counts[feed.table], max_errors)
        except Exception as exc:  # recorded in the audit, then reported as a failed feed
            result = FeedResult(feed.file_base_name, feed.table, FAILED, error=f"{type(exc).__name__}: {exc}", problem=problem_of(exc))
        results.append(result)
        status = SUCCEEDED if result.status == LOADED else FAILED
        entries.append(
            AuditEntry(
                run_id,
                BRONZE,
                feed.table,
                status,
                result.rows_loaded,
                clock.seconds(),
                result.error,
                clock.started_at,
                result.problem,
            )
        )
        if result.status == FAILED:
            failure = result.error
    if any(r.rows_rejected for r in results):
        tried = [feed for feed, result in zip(feeds, results) if result.status != SKIPPED]
        rejects = rejected_rows(warehouse.spark, path).where(reduce(or_, (F.col("file_name").endswith(feed.file_suffix) for feed in tried)))
        warehouse.append(OPS, QUARANTINE_TABLE, rejects.withColumn("run_id", F.lit(run_id)), QUARANTINE_SCHEMA)
    elif not warehouse.exists(OPS, QUARANTINE_TABLE):
        warehouse.create_empty([(OPS, QUARANTINE_TABLE, QUARANTINE_SCHEMA)])
    entries.append(
        AuditEntry(
            run_id,
            BRONZE,
            None,
            FAILED if failure else SUCCEEDED,
            sum(r.rows_loaded for r in results),
            layer_clock.seconds(),
            failure,
            layer_clock.started_at,
            next((r.problem for r in results if r.problem), None),
        )
    )
    record(warehouse, entries)
    return results


def feed_results_frame(spark: SparkSession, results: list[FeedResult]) -> DataFrame:
    return spark.createDataFrame([r.row() for r in results], FEED_RESULT_SCHEMA)


# ------------------------------------------------------------------------ silver load


def load_silver(
    warehouse: Warehouse,
    run_ts: Clock,
    as_of: Clock | None = None,
    bronze: dict[str, DataFrame] | None = None,
    run_id: str | None = None,
) -> dict[str, int]:
    """Rebuild the six silver tables in fixed order, each stamped with ``run_ts``.

    ``bronze`` maps table names to input frames; by default the bronze layer's tables are
    read.  Each table is validated before it is published.  On the first failure the error
    is recorded in the audit and raised; tables already rebuilt stay, later ones are
    untouched.  Returns the rows written per table.
    """
    run_id = run_id or new_run_id()
    layer_clock = Stopwatch()
    counts: dict[str, int] = {}
    entries: list[AuditEntry] = []
    for table in TABLE_ORDER:
        clock = Stopwatch()
        try:
            source = bronze[table] if bronze is not None else warehouse.read(BRONZE, table)
            rows = warehouse.publish(SILVER, table, build_silver(table, source, run_ts, as_of), SILVER_SCHEMAS[table])
        except Exception as exc:
            message = f"{table}: {type(exc).__name__}: {exc}"
            record(
                warehouse,
                [
                    *entries,
                    AuditEntry(run_id, SILVER, table, FAILED, 0, clock.seconds(), message, clock.started_at, problem_of(exc)),
                    AuditEntry(
                        run_id,
                        SILVER,
                        None,
                        FAILED,
                        sum(counts.values()),
                        layer_clock.seconds(),
                        message,
                        layer_clock.started_at,
                        problem_of(exc),
                    ),
                ],
            )
            raise LoadError(message) from exc
        counts[table] = rows
        entries.append(AuditEntry(run_id, SILVER, table, SUCCEEDED, rows, clock.seconds(), None, clock.started_at))
    entries.append(
        AuditEntry(
            run_id, SILVER, None, SUCCEEDED, sum(counts.values()), layer_clock.seconds(), None, layer_clock.started_at
        )
    )
    record(warehouse, entries)
    return counts


def counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), "table_name STRING, row_count BIGINT")


# -------------------------------------------------------------------------- gold load

GOLD_TABLES = (
    "dim_customers",
    "dim_products",
    "fact_sales",
    "sales_by_month",
    "customer_lifetime",
    "product_performance",
)


def load_gold(warehouse: Warehouse, run_id: str | None = None) -> dict[str, int]:
    """Build the gold tables from the published silver tables and publish each one.

    Dimensions and the fact are built from silver; the reports read the fact as just
    published, so it is computed once.  Each table is validated before it is published,
    audited like the other layers, and the first failure stops the job and is raised.
    """
    run_id = run_id or new_run_id()
    silver = {t: warehouse.read(SILVER, t) for t in TABLE_ORDER}

    def fact() -> DataFrame:
        return warehouse.read(GOLD, "fact_sales")

    builders = {
        "dim_customers": lambda: gold.dim_customers(
            silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"]
        ),
        "dim_products": lambda: gold.dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"]),
        "fact_sales": lambda: gold.fact_sales(
            silver["crm_sales_details"], silver["crm_prd_info"], silver["crm_cust_info"]
        ),
        "sales_by_month": lambda: gold.sales_by_month(fact(), silver["erp_px_cat_g1v2"]),
        "customer_lifetime": lambda: gold.customer_lifetime(fact()),
        "product_performance": lambda: gold.product_performance(fact()),
    }
    layer_clock = Stopwatch()
    counts: dict[str, int] = {}
    entries: list[AuditEntry] = []
    for table in GOLD_TABLES:
        clock = Stopwatch()
        try:
            df = builders[table]()
            schema = StructType([StructField(f.name, f.dataType, True) for f in df.schema.fields])
            rows = warehouse.publish(GOLD, table, df, schema)
        except Exception as exc:
            message = f"{table}: {type(exc).__name__}: {exc}"
            record(
                warehouse,
                [
                    *entries,
                    AuditEntry(run_id, GOLD, table, FAILED, 0, clock.seconds(), message, clock.started_at, problem_of(exc)),
                    AuditEntry(
                        run_id, GOLD, None, FAILED, sum(counts.values()), layer_clock.seconds(), message,
                        layer_clock.started_at, problem_of(exc),
                    ),
                ],
            )
            raise LoadError(message) from exc
        counts[table] = rows
        entries.append(AuditEntry(run_id, GOLD, table, SUCCEEDED, rows, clock.seconds(), None, clock.started_at))
    entries.append(
        AuditEntry(run_id, GOLD, None, SUCCEEDED, sum(counts.values()), layer_clock.seconds(), None, layer_clock.started_at)
    )
    record(warehouse, entries)
    return counts


# ----------------------------------------------------------------------------- reports

BRONZE_REPORT = "bronze_quality_report"
SILVER_REPORT = "silver_quality_report"


def write_bronze_report(warehouse: Warehouse, bronze: dict[str, DataFrame], as_of: Clock, run_ts: Clock) -> DataFrame:
    """Compute the pre-cleansing report on ``bronze`` and publish it as ``ops.bronze_quality_report``.

    The referential checks compare against the silver rules applied to the same bronze
    tables, so the report describes the inputs whether or not silver has been rebuilt.
    """
    customers = build_silver("crm_cust_info", bronze["crm_cust_info"], run_ts)
    products = product_keys(bronze["crm_prd_info"])
    report = quality.bronze_quality_report(bronze, customers, products, as_of)
    warehouse.publish(OPS, BRONZE_REPORT, report, REPORT_SCHEMA)
    return warehouse.read(OPS, BRONZE_REPORT)


def write_silver_report(warehouse: Warehouse, silver: dict[str, DataFrame], as_of: Clock) -> DataFrame:
    """Compute the post-cleansing report on ``silver`` and publish it as ``ops.silver_quality_report``."""
    report = quality.silver_quality_report(silver, as_of)
    warehouse.publish(OPS, SILVER_REPORT, report, REPORT_SCHEMA)
    return warehouse.read(OPS, SILVER_REPORT)


# ------------------------------------------------------------------------ full refresh


def refresh_warehouse(
    warehouse: Warehouse,
    lines: DataFrame,
    run_ts: Clock,
    as_of: Clock | None = None,
    max_errors: int | None = None,
    run_id: str | None = None,
) -> list[tuple[str, str, int]]:
    """Create the layers, load bronze from the extract lines, rebuild silver, write both
    quality reports.  Stops at the first failure.  Returns (layer, table, rows) per table."""
    run_id = run_id or new_run_id()
    as_of = as_of if as_of is not None else run_ts
    create_layer_tables(warehouse)
    results = load_bronze(warehouse, lines, run_id, max_errors)
    failed = [r for r in results if r.status == FAILED]
    if failed:
        raise LoadError(f"bronze load failed: {failed[0].error}")
    bronze = {t: warehouse.read(BRONZE, t) for t in TABLE_ORDER}
    counts = load_silver(warehouse, run_ts, as_of, bronze, run_id)
    write_bronze_report(warehouse, bronze, as_of, run_ts)
    write_silver_report(warehouse, {t: warehouse.read(SILVER, t) for t in TABLE_ORDER}, as_of)
    written = [(BRONZE, r.target_table, r.rows_loaded) for r in results]
    written += [(SILVER, t, counts[t]) for t in TABLE_ORDER]
    return written
