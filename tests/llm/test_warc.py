"""WARC archives: round trips, equal pages and damaged files. All pages are made up."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io

import pytest

from tripmart.llm.warc import read_archives, read_records, record_bytes, write_archives

PAGES = "page_id long, url string, html string, digest string, original long"
DATE = "2025-01-01T00:00:00Z"


def pages(spark, rows):
    """Pages with two further columns, named like columns that the operator adds."""
    return spark.createDataFrame([(*r, "x", 0) for r in rows], PAGES)


def digest(html: str) -> str:
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


def test_round_trip_with_equal_and_odd_pages(spark, scratch):
    rows = [
        (1, "http://a.example/1", "<p>same</p>"),
        (2, "http://a.example/2\r\nWARC-Type: x", "<p>same</p>"),
        (9, None, "<p>same</p>"),
        (3, "http://a.example/é", "Content-Length: 7\r\n\r\n\r\n\r\nWARC/1.1\r\n"),
        (4, "", None),
        (5, "http://a.example/5", ""),
        (6, "http://a.example/6", "ü" * 400_000),
        (-7, "http://a.example/7", "\x00"),
    ]
    write_archives(pages(spark, rows).repartition(3), f"{scratch}/w")
    got = {r.page_id: r for r in read_archives(spark, f"{scratch}/w").collect()}
    assert len(got) == len(rows)
    originals = {1: 9, 2: 9, 4: 5}
    for page_id, _, html in rows:
        html, r = html or "", got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(html.encode()), digest(html))
        assert (r.record_type, r.refers_to) == (("revisit", originals[page_id]) if page_id in originals else ("response", None))
        assert r.payload == (None if page_id in originals else html.encode())
    assert got[2].url == "http://a.example/2%0D%0AWARC-Type:%20x" and got[9].url is None and got[3].url.endswith("é")


def test_short_pages_are_stored_each_if_asked(spark, scratch):
    write_archives(pages(spark, [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]), f"{scratch}/w", 3)
    got = {(r.page_id, r.refers_to) for r in read_archives(spark, f"{scratch}/w", payloads=False).collect()}
    assert got == {(1, None), (2, None), (3, 4), (4, None)}


def test_repeated_rows_pages_without_id_and_empty_tables(spark, scratch):
    write_archives(pages(spark, [(1, "u", "a"), (1, "u", "a"), (None, "u", "a"), (None, "u", "b")]), f"{scratch}/w")
    got = [(r.page_id, r.record_type, r.refers_to) for r in read_archives(spark, f"{scratch}/w").collect()]
    assert sorted(got, key=str) == [(1, "response", None), (1, "response", None), (None, "response", None), (None, "revisit", 1)]
    write_archives(pages(spark, []), f"{scratch}/none")
    assert read_archives(spark, f"{scratch}/none").collect() == []


def test_archives_are_ordinary_gzip_files_and_damage_is_noticed():
    records = [record_bytes(i, "http://a.example/", b"<p>%d</p>" % i * 999, DATE) for i in range(30)]
    assert gzip.decompress(b"".join(records)).count(b"WARC/1.1\r\n") == 30
    assert len(list(read_records(io.BytesIO(b"".join(records))))) == 30
    with pytest.raises(ValueError, match="ends within"):
        list(read_records(io.BytesIO(b"".join(records)[:-9])))
    plain = gzip.decompress(records[7])
    for damaged, message in [
        (plain.replace(b"<p>7</p>", b"<p>8</p>", 1), "digest"),
        (plain[:-5] + plain[-4:], "length"),
        (plain.replace(b"sha1:", b"sha1:A", 1), "payload-digest"),
    ]:
        with pytest.raises(ValueError, match=message):
            list(read_records(io.BytesIO(records[0] + gzip.compress(damaged))))
