from __future__ import annotations

import hashlib
import random

from ledgerflow.llm import warc

PAGES = "page_id long, url string, html string"


def archive(spark, scratch, rows):
    pages = spark.createDataFrame(rows, PAGES).selectExpr("*", "1 AS digest", "2 AS original").repartition(3)
    return warc.read_archive(spark, scratch, warc.write_archive(pages, scratch))


def test_round_trip_of_payloads_that_look_like_records(spark, scratch):
    """Made-up pages with line breaks, record marks and headers, read in splits of a few bytes."""
    rng = random.Random(6)
    bits = ["\r\n", "\r\n\r\n", "\n", "\r", "WARC/1.1\r\n", "WARC-Warcinfo-ID: <urn:uuid:", "Content-Length: 3\r\n", "é", "\U0001f600", "<p>", "x" * 40]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 12))) for _ in range(60)]
    rows = [(k, f"http://a/{k} b\r\nX: y", rng.choice(texts)) for k in range(300)] + [(900, None, None), (901, "", ""), (902, "u", "z" * 400_000)]
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "3000")
    try:
        got = {r["page_id"]: r for r in archive(spark, scratch, rows).collect()}
    finally:
        spark.conf.set(key, before)
    assert len(got) == len(rows)
    first = {}
    for page, _, html in sorted(rows):
        first.setdefault(html or "", page)
    for page, _, html in rows:
        data, r = (html or "").encode(), got[page]
        revisit = len(data) >= 100 and first[html] != page
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", first[html]) if revisit else ("response", None))
        assert r["payload"] == (None if revisit else data)


def test_missing_and_repeated_pages(spark, scratch):
    text = "t" * 100
    rows = archive(spark, scratch, [(None, "a", text), (3, "a", text), (3, "a", text), (4, None, text)]).collect()
    assert sorted((r["page_id"] or 0, r["record_type"], r["refers_to"]) for r in rows) == [
        (0, "revisit", 3), (3, "response", None), (3, "response", None), (4, "revisit", 3)]


def test_many_revisits_are_all_read(spark, scratch):
    """Revisits end in the line breaks that also part records, wherever a read buffer ends."""
    pages = spark.range(400_000).selectExpr("id AS page_id", "concat('http://a/', id) AS url", "repeat('t', 100) AS html")
    rows = warc.read_archive(spark, scratch, warc.write_archive(pages.coalesce(1), scratch))
    assert rows.selectExpr("count(*)", "count(DISTINCT page_id)", "count_if(record_type = 'revisit')").first()[:] == (400_000, 400_000, 399_999)


def test_empty_table(spark, scratch):
    assert archive(spark, scratch, []).collect() == []
