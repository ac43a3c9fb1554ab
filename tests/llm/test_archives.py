"""Archives hold valid records, and the report on them equals what plain Python finds in the pages."""

import base64
import hashlib
import re

from starforge.llm import jobs, warc

# Made-up pages: copies, a text with record separators, missing and odd values, a repeated row.
PAGES = [
    (1, "http://a.example/1", "same"), (2, "http://a.example/2", "same"), (7, "http://a.example/7", "same"),
    (3, None, None), (4, "http://b.example/\r\nx", ""), (5, "http://b.example/5", "a\r\n\r\nWARC/1.1\r\n\r\n\r\n\r\nb"),
    (6, "http://b.example/6", "é" * 100_000), (8, "http://c.example/8", "twice"), (8, "http://c.example/8", "twice"),
]
SCHEMA = "page_id long, url string, html string"


def test_report_equals_plain_python(spark, tmp_path):
    spark.createDataFrame(PAGES, SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    holder = {}
    for page, _, html in PAGES:
        holder[html or ""] = max(page, holder.get(html or "", page))
    expected = []
    for page, _, html in PAGES:
        data, stored = (html or "").encode(), holder[html or ""]
        expected.append((page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                         "response" if stored == page else "revisit", None if stored == page else stored))
    found = [tuple(r) for r in jobs.page_archives(spark, str(tmp_path)).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_records_have_the_required_headers(spark, tmp_path):
    warc.write_archives(spark.createDataFrame(PAGES, SCHEMA), f"{tmp_path}/warc")
    records = warc.read_records(spark, f"{tmp_path}/warc").collect()
    assert len(records) == 3 * len(PAGES) == len({r.record_id for r in records})
    for r in records:
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", r.headers["warc-date"])
        assert re.fullmatch(r"<urn:uuid:[0-9a-f-]{36}>", r.record_id)
        assert ("warc-profile" in r.headers) == (r.record_type == "revisit")
    stored = {(r.headers["warc-target-uri"], r.headers["warc-date"]) for r in records if r.record_type == "response"}
    revisits = [r.headers for r in records if r.record_type == "revisit"]
    assert {(h["warc-refers-to-target-uri"], h["warc-refers-to-date"]) for h in revisits} <= stored
    assert {r.concurrent_to for r in records if r.concurrent_to} <= {r.record_id for r in records}


def test_no_pages(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], SCHEMA), f"{tmp_path}/warc")
    assert warc.assemble_captures(warc.read_records(spark, f"{tmp_path}/warc")).count() == 0
