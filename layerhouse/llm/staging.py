"""Intermediate tables on the cluster's shared storage, and connected components on them.

Iterative jobs cut their lineage by writing a table under the session's shared work folder
(``spark.checkpoint.dir``) and reading it back: the files survive lost executors, and their
true size lets Spark broadcast a small table and shuffle a large one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerhouse.plans.warehouse import new_version, work_root

BROADCAST_ROWS = 1 << 19
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers in batches of 8 MB, unless the session was built with another size.

    Every running task holds a few batches on both sides, so this bounds its memory
    however long the texts are.
    """
    if not spark.sparkContext.getConf().contains(BATCH_BYTES):
        spark.conf.set(BATCH_BYTES, "8m")


def new_folder(df: DataFrame, name: str) -> str:
    """Path of a new, not yet existing folder for ``name`` on shared storage."""
    return f"{work_root(df.sparkSession)}/llm/{name}-{new_version()}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage once and return the written table."""
    path = new_folder(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(table: DataFrame) -> DataFrame:
    """Broadcast a stored table of short rows to the tasks of a join if it has at most
    ``BROADCAST_ROWS``; a longer one is joined as Spark sees fit."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """Label every node of an undirected graph with the smallest node it can reach.

    ``edges`` has long columns ``a`` and ``b``; the result has one row (``node``,
    ``component``) per node that has an edge to another node.  Each round links the larger
    neighbours of every node to its smallest neighbour, then its smaller ones, which turns
    each component into a star around its smallest node in few rounds.  A node with very
    many edges is never gathered in one place: minima are pre-aggregated and joined back.
    An empty graph gives an empty table.
    """
    current = stored(_directed(edges), name)
    previous = None
    while True:
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == previous:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select("b", "b").distinct()
            )
        previous = mark
        both = current.union(current.select("b", "a"))
        larger = both.join(_least(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        hooked = _directed(larger)
        least = _least(hooked)
        smaller = hooked.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        current = stored(_directed(smaller.union(least)), name)


def _directed(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node, without loops."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def _least(edges: DataFrame) -> DataFrame:
    """The smallest node among each node and its neighbours."""
    return edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("least"))
