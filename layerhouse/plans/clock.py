"""The run's clock.

Every job of one run uses a single ``run_ts`` (stamped on silver rows) and ``as_of`` (the
instant after which a date is "in the future"), so a job's result never depends on when
each task happens to run and a rerun reproduces it exactly.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Session settings that pin the clock of the registered jobs.
RUN_TS_CONF = "layerhouse.run_ts"
AS_OF_CONF = "layerhouse.as_of"

#: Clock of the bundled extract: the registered jobs replay it as of this instant unless the
#: session pins another one, so every rerun gives identical rows.
EXTRACT_CLOCK = "2026-01-01 00:00:00"


def run_ts(spark: SparkSession) -> str:
    """The run timestamp (``yyyy-MM-dd HH:mm:ss``) for jobs started from this session."""
    return spark.conf.get(RUN_TS_CONF, None) or EXTRACT_CLOCK


def as_of(spark: SparkSession) -> str:
    """The instant after which dates count as in the future; defaults to the run timestamp."""
    return spark.conf.get(AS_OF_CONF, None) or run_ts(spark)
