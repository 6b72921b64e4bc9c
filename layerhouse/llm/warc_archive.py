"""Write pages to WARC archives, and read archives of any size in parallel.

A record says how long it is, but a task that starts in the middle of a file can't tell a
record's first line from the same characters inside a payload.  So all tasks report every
place that looks like a record, with the place where the next one would have to begin.
Following these links from the start of the file by pointer jumping reaches exactly the
true records; all other places belong to the payload around them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerhouse.llm.staging import stored

MAGIC = b"WARC/1."
LEAST_SHARED_BYTES = 1000
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "type string, id string, uri string, refers_to string, digest string, payload binary"

_LENGTH = re.compile(rb"\r\ncontent-length:\s*(\d+)\s*(?:\r\n|$)", re.IGNORECASE)


def write_archives(pages: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z", records_per_file: int = 100_000) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to new files in ``path``.

    Of pages with equal payloads of at least ``LEAST_SHARED_BYTES`` bytes, the one with the
    largest id is a response; the others are revisits that refer to it and hold no payload.
    A null html is an empty payload, and a null url leaves out the target address.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    shared = (
        rows.where(F.octet_length("html") >= LEAST_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    rows = rows.join(stored(shared.select("digest", "first"), "warc-shared"), "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    body = F.concat(F.lit(HTTP_HEAD), F.when(revisit, "").otherwise(F.col("html")))

    def line(name: str, value) -> F.Column:
        return F.concat(F.lit(f"\r\n{name}: "), value)

    def urn(page_id: str) -> F.Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(">"))

    record = F.concat(
        F.lit(MAGIC.decode() + "1"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn("page_id")),
        line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", urn("first")), line("WARC-Profile", F.lit(IDENTICAL)))).otherwise(""),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", F.octet_length(body).cast("string")),
        F.lit("\r\n\r\n"),
        body,
    )
    # Every record ends with two line breaks, which the text writer adds.
    rows.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", records_per_file).text(path)


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """The files' bytes cut at every record mark, each part numbered within its split."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, count = None, 0
        for batch in batches:
            files, starts = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            numbers = []
            for own in zip(files, starts):
                split, count = own, count + 1 if own == split else 0
                numbers.append(count)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers, pa.int64())], ["data", "file", "split", "number"])

    text = spark.read.option("lineSep", MAGIC.decode()).text(path)
    return text.select(F.col("value").cast("binary"), "_metadata.file_path", "_metadata.file_block_start").mapInArrow(
        number, "data binary, file string, split long, number long"
    )


def _claims(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Length of each part, and of the record that it seems to begin (0 if none)."""
    for batch in batches:
        lengths, claims = [], []
        for value in batch.column(0):
            data = value.as_buffer().to_pybytes()
            head = data.find(b"\r\n\r\n")
            found = _LENGTH.search(data[:head]) if head >= 0 else None
            lengths.append(len(data))
            claims.append(len(MAGIC) + head + 4 + int(found[1]) + 4 if found else 0)
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(lengths), pa.array(claims)], ["file", "split", "number", "length", "claim"])


def reachable(offsets: np.ndarray, claims: np.ndarray) -> np.ndarray:
    """Which candidates follow from the one at offset 0, each by its claimed length."""
    count = len(offsets)
    target = np.searchsorted(offsets, offsets + claims)
    exact = (claims > 0) & (target < count) & (offsets[np.minimum(target, count - 1)] == offsets + claims)
    jump = np.append(np.where(exact, target, count), count)
    reached = np.zeros(count + 1, bool)
    reached[0] = count > 0 and offsets[0] == 0 and claims[0] > 0
    while (jump[:-1] < count).any():  # each round doubles the distance covered
        reached[jump[reached]] = True
        jump = jump[jump]
    return reached[:-1] & (claims > 0)


def _owners(file: pd.DataFrame) -> pd.DataFrame:
    """Parts that aren't a whole record, with the number of the record they belong to."""
    file = file.sort_values(["split", "number"], ignore_index=True)
    parts = file.iloc[1:]  # what stands before the first mark is no record
    ends = (file["length"] + len(MAGIC)).cumsum().to_numpy()
    offsets = ends[:-1] - len(MAGIC)
    true = reachable(offsets, parts["claim"].to_numpy()) if len(parts) and file["length"].iloc[0] == 0 else np.zeros(len(parts), bool)
    owner = np.cumsum(true)
    single = true & (np.bincount(owner, minlength=len(parts) + 1)[owner] == 1)
    odd = parts.assign(owner=owner, position=np.arange(len(parts)))[~single]
    return pd.concat([file.iloc[:1].assign(owner=0, position=-1), odd])[["file", "split", "number", "owner", "position"]]


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse whole records, each without its leading mark."""
    schema = pa.schema({k: pa.binary() if kind == "binary" else pa.string() for k, kind in (c.split() for c in RECORD.split(", "))})
    for batch in batches:
        rows = []
        for value in batch.column(0):
            head, _, body = value.as_buffer().to_pybytes().partition(b"\r\n\r\n")
            fields = {}
            for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
                name, _, text = line.partition(":")
                fields[name.strip().lower()] = text.strip()
            body = body[: int(fields["content-length"])]
            if fields.get("content-type", "").startswith("application/http"):
                body = body.partition(b"\r\n\r\n")[2]
            rows.append({
                "type": fields.get("warc-type"),
                "id": fields.get("warc-record-id"),
                "uri": fields.get("warc-target-uri"),
                "refers_to": fields.get("warc-refers-to"),
                "digest": fields.get("warc-payload-digest"),
                "payload": body,
            })
        yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the uncompressed WARC files in ``path``.

    Returns ``type``, ``id``, ``uri``, ``refers_to``, ``digest`` (null where a record lacks
    the field) and ``payload``: the record's block, without the HTTP header if it has one.
    Records behind a damaged length can't be told from payload and are left out.
    """
    parts = _segments(spark, path)
    claims = parts.mapInArrow(_claims, "file string, split long, number long, length long, claim long")
    odd = claims.groupBy("file").applyInPandas(
        lambda file: _owners(file), "file string, split long, number long, owner long, position long"
    )
    odd = stored(odd, "warc-parts")
    place = ["file", "split", "number"]
    whole = parts.join(odd, place, "left_anti").select("data")
    joined = (
        parts.join(odd.where("owner > 0"), place)
        .groupBy("file", "owner")
        .agg(F.sort_array(F.collect_list(F.struct("position", "data"))).alias("parts"))
        .select(F.aggregate(F.slice("parts", 2, F.size("parts")), F.element_at("parts", 1)["data"], lambda a, b: F.concat(a, F.lit(MAGIC), b["data"])).alias("data"))
    )
    return whole.union(joined).mapInArrow(_records, RECORD)
