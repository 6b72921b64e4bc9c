"""Load audit: one row per table load and per layer, appended to ``ops.load_audit``."""

from __future__ import annotations

import datetime as dt
import math
import time
from dataclasses import dataclass, field

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.plans.warehouse import OPS, Warehouse
from layerhouse.schemas import AUDIT_SCHEMA

AUDIT_TABLE = "load_audit"
SUCCEEDED = "succeeded"
FAILED = "failed"


@dataclass
class LoadProblem:
    """Kind of a failure: a number or name that failures of one kind share, and its SQLSTATE."""

    number: str
    state: str


TOO_MANY_REJECTS = LoadProblem("TOO_MANY_REJECTED_LINES", "22000")


def problem_of(exc: Exception) -> LoadProblem:
    """Spark's error condition and SQLSTATE; for other errors their type and HY000."""
    condition, state = None, None
    if isinstance(exc, PySparkException):
        condition, state = exc.getCondition(), exc.getSqlState()
    return LoadProblem(condition or type(exc).__name__, state or "HY000")


@dataclass
class AuditEntry:
    run_id: str
    layer: str
    table_name: str | None
    status: str
    rows_written: int
    duration_seconds: int
    error_message: str | None
    started_at: dt.datetime
    error: LoadProblem | None = None


@dataclass
class Stopwatch:
    """Measures one load in whole seconds."""

    started_at: dt.datetime = field(default_factory=lambda: dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    _t0: float = field(default_factory=time.monotonic)

    def seconds(self) -> int:
        return max(0, int(math.floor(time.monotonic() - self._t0)))


def record(warehouse: Warehouse, entries: list[AuditEntry]) -> None:
    """Append audit rows; earlier runs are never overwritten."""
    if not entries:
        return
    rows = [
        (e.run_id, e.layer, e.table_name, e.status, e.rows_written, e.duration_seconds, e.error_message, e.started_at)
        + ((e.error.number, e.error.state) if e.error else (None, None))
        for e in entries
    ]
    warehouse.append(OPS, AUDIT_TABLE, warehouse.spark.createDataFrame(rows, AUDIT_SCHEMA), AUDIT_SCHEMA)


def read_audit(warehouse: Warehouse, run_id: str | None = None) -> DataFrame:
    """Audit rows (of one run when ``run_id`` is given): outcome, rows, duration and message."""
    df = warehouse.read(OPS, AUDIT_TABLE)
    if run_id is not None:
        df = df.where(F.col("run_id") == run_id)
    return df.select(*[f.name for f in AUDIT_SCHEMA.fields if f.name not in ("started_at", "error_number", "error_state")])


def read_failures(warehouse: Warehouse, run_id: str | None = None) -> DataFrame:
    """Every failed table load (of one run when ``run_id`` is given) with its error."""
    df = warehouse.read(OPS, AUDIT_TABLE).where((F.col("status") == FAILED) & F.col("table_name").isNotNull())
    if run_id is not None:
        df = df.where(F.col("run_id") == run_id)
    return df.select("layer", "table_name", "error_message", "error_number", "error_state")
