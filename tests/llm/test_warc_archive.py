"""Pages written to archives and read back, payloads with record marks included."""

import hashlib

import numpy as np

from layerhouse.llm.warc_archive import reachable, read_archives, write_archives

FAKE = "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"


def _round_trip(spark, pages, folder, **options):
    write_archives(pages, folder, **options)
    return {r.id: r for r in read_archives(spark, folder).collect()}


def test_all_payloads_come_back(spark, scratch_dir):
    long = "é" * 700
    html = {1: "a", 2: None, 3: FAKE, 4: "WARC/1.", 5: long, 6: long, 7: long, 8: FAKE * 40, 9: "b" * 400, 10: "b" * 400, 11: "WARC/1.0\r\n" * 3}
    pages = spark.createDataFrame([(k, f"http://x/{k}\n", v) for k, v in html.items()], "page_id long, url string, html string")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")  # several splits a file
    try:
        got = _round_trip(spark, pages.coalesce(2), scratch_dir + "/warc", records_per_file=4)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == len(html)
    for k, text in html.items():
        record = got[f"<urn:page:{k}>"]
        assert record.digest == "sha1:" + hashlib.sha1((text or "").encode()).hexdigest()
        assert record.uri == f"http://x/{k}"
        if k in (5, 6):
            assert (record.type, record.refers_to, bytes(record.payload)) == ("revisit", "<urn:page:7>", b"")
        else:
            assert (record.type, record.refers_to, bytes(record.payload).decode()) == ("response", None, text or "")


def test_an_empty_table(spark, scratch_dir):
    assert _round_trip(spark, spark.createDataFrame([], "page_id long, url string, html string"), scratch_dir + "/none") == {}


def test_only_the_chain_from_the_start_is_reached():
    offsets = np.array([0, 40, 70, 100, 130, 200])
    claims = np.array([70, 30, 60, 30, 70, 999])
    assert reachable(offsets, claims).tolist() == [True, False, True, False, True, True]
    assert not reachable(np.array([5, 10]), np.array([5, 5])).any()
