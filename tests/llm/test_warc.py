import base64
import gzip
import hashlib

import pytest

from quarry.llm import warc

# Made-up pages: repeated, empty and missing payloads, ids and addresses.
PAGES = [(1, "http://a.example/x y", "<p>one</p>"), (2, None, "<p>one</p>"), (3, "http://b.example/", None),
         (4, "http://b.example/\r\nX: 1", ""), (5, "http://ü.example/", "größe\r\n\r\nWARC/1.1\r\n"),
         (9, "http://a.example/", "<p>one</p>"), (None, "http://c.example/", "no id"), (7, "u", "z" * 300_000)]


def test_round_trip_stores_equal_payloads_once(spark):
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string")
    index = warc.write_archives(pages, "2026-01-01T00:00:00Z")
    rows = {r["id"]: r for r in warc.read_records(index).collect()}
    assert len(rows) == len(PAGES) == index.count()
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        row = rows[page_id]
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        first = {1: 9, 2: 9, 3: 4}.get(page_id)
        assert (row["record_type"], row["refers_to"]) == ("revisit" if first else "response", first)
        assert row["payload"] == (None if first else payload)
    assert rows[1]["url"] == "http://a.example/x%20y" and rows[2]["url"] is None


def test_selected_records_are_read_by_their_range(spark):
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string")
    index = warc.write_archives(pages, "2026-01-01T00:00:00Z", min_revisit_bytes=1)
    one = index.filter("id = 5").first()
    with open(one["file"].removeprefix("file:"), "rb") as archive:
        archive.seek(one["offset"])
        assert gzip.decompress(archive.read(one["length"])).startswith(b"WARC/1.1\r\n")
    found = {r["id"]: r["record_type"] for r in warc.read_records(index.filter("id in (3, 5)")).collect()}
    assert found == {3: "response", 5: "response"}
    assert warc.read_records(index.limit(0)).count() == 0


def test_damage_is_noticed():
    data, _ = warc.record(1, "u", b"payload", None, "2026-01-01T00:00:00Z")
    with pytest.raises(ValueError):
        warc.parse(data.replace(b"payload\r\n", b"paylaod\r\n"))
