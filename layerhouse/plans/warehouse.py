"""Layer databases and safely published tables.

A warehouse is a root folder plus one catalog database per layer (``bronze``, ``silver``,
``gold``) and one for operational tables (``ops``: load audit, quarantined lines, quality
reports).

Tables are replaced whole, but never in place: each load writes a new version folder
``<root>/<layer>/<table>/v=<version>``, validates what was written, and only then points the
catalog table at it (``ALTER TABLE ... SET LOCATION``, a metadata-only change).  While a
load runs or after it fails, readers keep seeing the previous complete version; a rerun
simply writes another version.  Old versions are left in place for the storage's own
retention rules.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from layerhouse.schemas import BRONZE, GOLD, SILVER

OPS = "ops"


class PublishError(RuntimeError):
    """A staged table version failed validation and was not published."""


def work_root(spark: SparkSession) -> str:
    """Shared folder for job state: the cluster's ``spark.checkpoint.dir``.

    Falls back to a folder under the session's warehouse directory when no checkpoint
    directory is configured.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_layerhouse"
    return root.rstrip("/")


def new_version() -> str:
    """A sortable, unique version id: UTC time plus a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


@dataclass
class Warehouse:
    """A warehouse rooted at ``root`` whose layers are catalog databases."""

    spark: SparkSession
    root: str
    databases: Mapping[str, str] = field(
        default_factory=lambda: {BRONZE: BRONZE, SILVER: SILVER, GOLD: GOLD, OPS: OPS}
    )

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> Warehouse:
        """A new, empty warehouse for one run of ``job`` under the session's work root.

        Its databases have names of their own, so runs never touch each other's tables nor
        those of a long-lived warehouse in the same catalog.
        """
        version = new_version()
        suffix = version.replace("-", "_").lower()
        databases = {layer: f"{layer}_{suffix}" for layer in (BRONZE, SILVER, GOLD, OPS)}
        return cls(spark, f"{work_root(spark)}/warehouse/{job}-{version}", databases)

    # ------------------------------------------------------------------ catalog

    def qualified(self, layer: str, table: str) -> str:
        return f"`{self.databases[layer]}`.`{table}`"

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.databases[layer]}.{table}")

    def create_layers(self) -> None:
        """Create the layer databases if they are missing.

        A database of that name that belongs to another warehouse is an error: its tables
        would be mistaken for this one's.
        """
        for layer, db in self.databases.items():
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/{layer}'")
            location = self.spark.catalog.getDatabase(db).locationUri
            if _normal(location) != _normal(f"{self.root}/{layer}"):
                raise ValueError(f"database {db} belongs to the warehouse at {location}, not to {self.root}")

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.qualified(layer, table))

    def _point(self, layer: str, table: str, path: str, schema: StructType) -> None:
        """Point the catalog table at ``path``, creating or re-creating it if needed."""
        name = self.qualified(layer, table)
        if self.exists(layer, table) and self._columns(layer, table) == _ddl_columns(schema):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")  # also uncaches the old files
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet LOCATION '{path}'")

    def _columns(self, layer: str, table: str) -> list[tuple[str, str]]:
        cols = self.spark.catalog.listColumns(f"{self.databases[layer]}.{table}")
        return [(c.name, c.dataType.upper()) for c in cols]

    def columns(self, layer: str, table: str) -> list[tuple[str, str]]:
        """(name, upper-case Spark SQL type) of each column, in order, as the catalog has it."""
        return self._columns(layer, table)

    # ------------------------------------------------------------------ versions

    def version_path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}/v={new_version()}"

    def stage(self, layer: str, table: str, df: DataFrame, schema: StructType) -> tuple[str, int]:
        """Write ``df`` conformed to ``schema`` as a new, unpublished version.

        Returns the version folder and the number of rows written, counted while writing.
        """
        path = self.version_path(layer, table)
        conformed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        obs = Observation()
        conformed.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
        return path, int(obs.get["rows"])

    def commit(self, layer: str, table: str, path: str, schema: StructType, expected_rows: int) -> None:
        """Validate a staged version (schema and row count) and publish it."""
        staged = self.spark.read.parquet(path)
        want = [(f.name, f.dataType) for f in schema.fields]
        got = [(f.name, f.dataType) for f in staged.schema.fields if f.name in schema.names]
        if got != want:
            raise PublishError(f"{layer}.{table}: staged schema {got} differs from the declared {want}")
        rows = staged.count()
        if rows != expected_rows:
            raise PublishError(f"{layer}.{table}: staged {rows} rows, expected {expected_rows}")
        self._point(layer, table, path, schema)

    def publish(self, layer: str, table: str, df: DataFrame, schema: StructType) -> int:
        """Replace the table's contents with ``df``: stage, validate, then swap.  Returns rows."""
        path, rows = self.stage(layer, table, df, schema)
        self.commit(layer, table, path, schema, rows)
        return rows

    def create_empty(self, tables: list[tuple[str, str, StructType]]) -> None:
        """Drop each (layer, table, schema) and create it again, empty, with that schema.

        Each table points at a new version folder holding only a schema-bearing empty file,
        so files of earlier versions are never read again (and never deleted).  The small
        writes run as concurrent Spark jobs.
        """
        paths = [self.version_path(layer, table) for layer, table, _ in tables]

        def write(i: int) -> None:
            self.spark.createDataFrame([], tables[i][2]).coalesce(1).write.parquet(paths[i])

        with ThreadPoolExecutor(max_workers=min(8, max(1, len(tables)))) as pool:
            list(pool.map(write, range(len(tables))))
        for (layer, table, schema), path in zip(tables, paths):
            self.register(layer, table, schema, path)

    # ------------------------------------------------------------------ append-only

    def append(self, layer: str, table: str, df: DataFrame, schema: StructType) -> None:
        """Append rows to an append-only table (audit, quarantine); earlier rows are kept."""
        path = f"{self.root}/{layer}/{table}/data"
        conformed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        conformed.write.mode("append").parquet(path)
        current = self.points_at(layer, table, path) and self._columns(layer, table) == _ddl_columns(schema)
        if not current:  # columns may have been added since
            self.register(layer, table, schema, path)
        else:
            self.spark.catalog.refreshTable(self.qualified(layer, table))

    def register(self, layer: str, table: str, schema: StructType, path: str) -> None:
        """(Re)create the catalog table over ``path`` with the declared schema."""
        name = self.qualified(layer, table)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet LOCATION '{path}'")

    def points_at(self, layer: str, table: str, path: str) -> bool:
        """True when the table exists and is stored at ``path``."""
        return self.exists(layer, table) and self._location(layer, table) == _normal(path)

    def _location(self, layer: str, table: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(layer, table)}").collect()
        for r in rows:
            if r.col_name == "Location":
                return _normal(r.data_type)
        return ""


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def _ddl_columns(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString().upper()) for f in schema.fields]


def _normal(path: str) -> str:
    p = "/" + path[len("file:"):].lstrip("/") if path.startswith("file:") else path
    return os.path.normpath(p) if "://" not in p else p.rstrip("/")
