"""Typed loading of raw extract lines."""

from __future__ import annotations

import datetime as dt

from layerhouse.schemas import FEEDS_BY_TABLE, Feed
from layerhouse.sources.feeds import accepted_rows, feed_data_lines, parse_feed, rejected_lines

CUST = FEEDS_BY_TABLE["crm_cust_info"]
PRD = FEEDS_BY_TABLE["crm_prd_info"]


def _lines(spark, feed: Feed, texts: list[str]):
    name = "extract_001" + feed.file_suffix
    rows = [(name, 1, "header")] + [(name, i + 2, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, line STRING")


def test_customer_lines_accept_and_reject(spark):
    # Invented extract lines, made up for this test.
    texts = [
        "1,CU1, Ada ,Lo,M,F,2020-01-01",  # padding kept
        "2,CU2,,,,,",  # empty fields are NULL
        '3,"CU3",Bo,Li,S,M,2020-01-01',  # quotes are ordinary characters
        " 4 ,CU4,Cy,Lu,S,M,2020-01-01\r",  # padded integer, trailing CR
        "x,CU5,Di,Le,S,M,2020-01-01",  # not an integer
        '6,"CU6,Jr",Ed,La,S,M,2020-01-01',  # quoted comma: eight fields
        "7,short",  # too few fields
        "",  # empty line
        "9,CU9,Fa,Lo,S,M,2023-02-30",  # impossible date
        "10,CU10,Fa,Lo,S,M,31/12/2021",  # foreign date format
        "11," + "K" * 51 + ",Fa,Lo,S,M,2020-01-01",  # longer than 50 characters
        "99999999999999999999,CU12,Fa,Lo,S,M,2020-01-01",  # does not fit BIGINT
        "-13,CU13,Fa,Lo,S,M,2020-01-01",  # negative is fine
        "- 14,CU14,Fa,Lo,S,M,2020-01-01",  # space inside the number
    ]
    parsed = parse_feed(feed_data_lines(_lines(spark, CUST, texts), CUST), CUST)
    ok = {r.cst_id: r for r in accepted_rows(parsed, CUST).collect()}
    assert sorted(ok) == [-13, 1, 2, 3, 4]
    assert ok[1].cst_firstname == " Ada "
    assert ok[2].cst_key == "CU2" and ok[2].cst_firstname is None and ok[2].cst_create_date is None
    assert ok[3].cst_key == '"CU3"'
    assert ok[4].cst_create_date == dt.date(2020, 1, 1)
    bad = {r.line_no: r.reason for r in rejected_lines(parsed).collect()}
    assert sorted(bad) == [6, 7, 8, 9, 10, 11, 12, 13, 15]
    assert bad[9] == "empty line"
    assert "fields" in bad[7] and "fields" in bad[8]


def test_product_timestamps_with_and_without_fraction(spark):
    texts = [
        "1,AB-CD-X1,Kit,5,M,2021-01-25 00:00:00.000000,",
        "2,AB-CD-X1,Kit,5,M,2021-01-25 10:11:12,2021-02-01 00:00:00",
        "3,AB-CD-X1,Kit,5,M,2021-01-25 25:00:00,",
        "4,AB-CD-X1,Kit,5,M,2021-01-25,",
    ]
    parsed = parse_feed(feed_data_lines(_lines(spark, PRD, texts), PRD), PRD)
    ok = {r.prd_id: r for r in accepted_rows(parsed, PRD).collect()}
    assert sorted(ok) == [1, 2]
    assert ok[1].prd_start_dt == dt.datetime(2021, 1, 25)
    assert ok[2].prd_end_dt == dt.datetime(2021, 2, 1)


def test_header_and_other_files_are_ignored(spark):
    rows = [
        ("x/source_crm/cust_info.csv", 1, "1,CU1,A,B,M,F,2020-01-01"),
        ("x/source_crm/cust_info.csv.bak", 2, "2,CU2,A,B,M,F,2020-01-01"),
        ("y/source_crm/cust_info.csv", 2, "3,CU3,A,B,M,F,2020-01-01"),
    ]
    lines = spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, line STRING")
    parsed = parse_feed(feed_data_lines(lines, CUST), CUST)
    assert [r.cst_id for r in accepted_rows(parsed, CUST).collect()] == [3]


def _python_accepts(line: str, schema) -> bool:
    """Plain-Python statement of the acceptance rule, used as a brute-force check."""
    import re

    if line.endswith("\r"):
        line = line[:-1]
    fields = line.split(",")
    if len(fields) != len(schema.fields):
        return False
    for raw, field in zip(fields, schema.fields):
        if raw == "":
            continue
        kind = field.dataType.simpleString()
        if kind == "string":
            if len(raw) > 50:
                return False
        elif kind in ("int", "bigint"):
            if not re.fullmatch(r" *-?[0-9]+ *", raw):
                return False
            bits = 31 if kind == "int" else 63
            if not -(2**bits) <= int(raw.strip()) < 2**bits:
                return False
        elif kind == "date":
            try:
                if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", raw):
                    return False
                dt.date.fromisoformat(raw)
            except ValueError:
                return False
        else:
            m = re.fullmatch(r"([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?", raw)
            if not m:
                return False
            try:
                dt.datetime.fromisoformat(f"{m.group(1)} {m.group(2)}:{m.group(3)}:{m.group(4)}")
            except ValueError:
                return False
    return True


def test_quarantine_equals_a_brute_force_parse(spark, data_root):
    import os

    from layerhouse.plans import jobs
    from layerhouse.schemas import FEEDS
    from layerhouse.sources.feeds import read_feed_lines

    for folder in ("sf0.01", "odd"):
        path = os.path.join(data_root, folder)
        expected = set()
        for r in read_feed_lines(spark, path).collect():
            feed = next((f for f in FEEDS if r.file_name.endswith(f.file_suffix)), None)
            if feed is not None and r.line_no > 1 and not _python_accepts(r.line, feed.schema):
                expected.add((r.file_name, r.line_no, r.line))
        got = {(r.file_name, r.line_no, r.line) for r in jobs.quarantine_csv_rejects(spark, path).collect()}
        assert got == expected
