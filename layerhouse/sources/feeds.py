"""Typed loading of raw comma-separated extract lines.

The extracts arrive as text lines (``file_name``, ``line_no``, ``line``).  A data line is
accepted when it splits into exactly the declared number of fields and every field converts:

* a line splits at every comma; double quotes are ordinary characters;
* one trailing carriage return is dropped; line 1 of each file is a header;
* an empty field is NULL;
* integers allow spaces around an optional minus sign and digits, and must fit the type;
* dates are ``yyyy-MM-dd`` and timestamps ``yyyy-MM-dd HH:mm:ss`` with an optional fraction
  of up to six digits, and must be real calendar values;
* strings are kept byte for byte and hold at most 50 characters.

Everything is one projection of built-in expressions, so a feed of any size is parsed in a
single map-only pass; rejected lines keep their file name, line number and text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegerType, LongType, StringType, StructType, TimestampNTZType

from layerhouse.schemas import FEEDS, MAX_STRING_LENGTH, Feed
from layerhouse.sources.tables import read_table

# \z is the very end; $ would also match before a final carriage return.
INTEGER_TEXT = r"^ *-?[0-9]+ *\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

ACCEPTED = "_accepted"
REASON = "_reason"
TARGET, REJECTED, HEADER = "target", "rejected", "header"
LINE_COLUMNS = ["file_name", "line_no", "line"]


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw extract lines table of a data folder."""
    return read_table(spark, data_dir, "feed_lines", columns=LINE_COLUMNS)


def feed_data_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Data lines (header excluded) of every file of ``feed``, across all extract folders."""
    return lines.where(F.col("file_name").endswith(feed.file_suffix) & (F.col("line_no") > 1))


def _convert(raw: Column, dtype: DataType) -> tuple[Column, Column, str]:
    """(typed value, converts?, failure text) for one non-empty raw field."""
    if isinstance(dtype, StringType):
        return raw, F.length(raw) <= MAX_STRING_LENGTH, f"longer than {MAX_STRING_LENGTH} characters"
    if isinstance(dtype, (IntegerType, LongType)):
        value = F.when(raw.rlike(INTEGER_TEXT), F.trim(raw).try_cast(dtype))
        return value, value.isNotNull(), f"not a {dtype.simpleString()} value"
    if isinstance(dtype, DateType):
        value = F.when(raw.rlike(DATE_TEXT), raw.try_cast(dtype))
        return value, value.isNotNull(), "not a yyyy-MM-dd date"
    if isinstance(dtype, TimestampNTZType):
        value = F.when(raw.rlike(TIMESTAMP_TEXT), raw.try_cast(dtype))
        return value, value.isNotNull(), "not a yyyy-MM-dd HH:mm:ss timestamp"
    raise TypeError(f"unsupported column type {dtype}")


def _text(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)


def _converted(schema: StructType) -> tuple[dict[str, Column], Column]:
    """Typed columns of a line cut into ``_fields``, and why it is rejected (NULL if it isn't)."""
    fields, n = F.col("_fields"), len(schema.fields)
    typed: dict[str, Column] = {}
    field_errors: list[Column] = []
    for i, field in enumerate(schema.fields):
        raw = F.try_element_at(fields, F.lit(i + 1))
        value, converts, failure = _convert(raw, field.dataType)
        typed[field.name] = F.when(raw != "", value).cast(field.dataType)
        field_errors.append(F.when((raw != "") & ~converts, F.lit(f"field {field.name}: {failure}")))
    reason = F.coalesce(
        F.when(F.col("_text") == "", F.lit("empty line")),
        F.when(F.size(fields) != n, F.concat(F.lit(f"expected {n} fields, found "), F.size(fields).cast("string"))),
        *field_errors,
    )
    return typed, reason


def parse_feed(lines: DataFrame, feed: Feed) -> DataFrame:
    """Split and convert every data line of ``feed``.

    Returns the line columns, one typed column per declared field, ``_accepted`` and
    ``_reason`` (NULL for accepted lines).
    """
    split = lines.select(*LINE_COLUMNS, _text(F.col("line")).alias("_text")).withColumn("_fields", F.split("_text", ",", -1))
    typed, reason = _converted(feed.schema)
    columns = [value.alias(name) for name, value in typed.items()]
    return split.select(*LINE_COLUMNS, reason.alias(REASON), *columns).withColumn(ACCEPTED, F.col(REASON).isNull())


def route_lines(lines: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Parse the lines of several feeds in one pass, each by the rules of its own feed.

    ``target`` is the table of an accepted line, ``rejected`` or, for line 1 of a file,
    ``header``; lines of other files are left out.  Every line has its ``file_name`` and the
    columns of its table, those of other tables are NULL; only lines that aren't accepted
    keep ``line_no``, ``line`` and a ``reason``.
    """
    number = F.coalesce(*(F.when(F.col("file_name").endswith(feed.file_suffix), F.lit(i)) for i, feed in enumerate(feeds)))
    split = (
        lines.select(*LINE_COLUMNS, number.alias("_feed"), _text(F.col("line")).alias("_text"))
        .where("_feed IS NOT NULL")
        .withColumn("_fields", F.split("_text", ",", -1))
    )
    reason, table = F.when(F.col("line_no") == 1, F.lit(HEADER)), F.lit(None)
    values: dict[str, list[Column]] = {}
    for i, feed in enumerate(feeds):
        own = F.col("_feed") == i
        typed, why = _converted(feed.schema)
        reason, table = reason.when(own, why), F.when(own, F.lit(feed.table)).otherwise(table)
        for name, value in typed.items():
            values.setdefault(name, []).append(F.when(own, value))
    judged = split.withColumn("reason", reason)
    kept = F.col("reason").isNotNull()
    target = F.when(F.col("reason") == HEADER, F.lit(HEADER)).when(kept, F.lit(REJECTED)).otherwise(table)
    return judged.select(
        target.alias(TARGET),
        "file_name",
        F.when(kept, F.col("line_no")).alias("line_no"),
        F.when(kept, F.col("line")).alias("line"),
        "reason",
        *(F.coalesce(*parts).alias(name) for name, parts in values.items()),
    )


def accepted_rows(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Typed rows of the accepted lines, in the feed's declared column order."""
    return parsed.where(F.col(ACCEPTED)).select(*feed.schema.fieldNames())


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """``file_name``, ``line_no``, ``line`` and ``reason`` of every rejected line."""
    return parsed.where(~F.col(ACCEPTED)).select(*LINE_COLUMNS, F.col(REASON).alias("reason"))


def rejected_rows(spark: SparkSession, path: str) -> DataFrame:
    """The rejected lines of routed lines that were written to ``path``, a folder per target."""
    return spark.read.schema("file_name STRING, line_no BIGINT, line STRING, reason STRING").parquet(f"{path}/{TARGET}={REJECTED}")


def ingest_feed(lines: DataFrame, feed: Feed) -> DataFrame:
    """Typed bronze rows of one feed: every accepted data line, repeats kept."""
    return accepted_rows(parse_feed(feed_data_lines(lines, feed), feed), feed)
