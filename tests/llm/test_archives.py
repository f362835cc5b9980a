"""Web archives: round trips, and ZIP directories written by another tool."""

from __future__ import annotations

import io
import zipfile

import pyarrow as pa
import pytest

from annocurate.llm import archives

PAGES = "page_id long, url string, html string, payload string"


def test_pages_come_back(spark, monkeypatch, scratch):
    monkeypatch.setattr(archives, "RANGE_BYTES", 2000)
    rows = [(i, f"http://x.example/{i}", f"<p>page {i % 40} é\r\n\r\n</p>" * (i % 7), "") for i in range(200)]
    rows += [(500, None, None, ""), (501, "http://a.example/\r\nb", "long " * 200_000, ""), (None, "u", "no id", ""), (502, "u", "no id", "")]
    packages = archives.write_archives(spark.createDataFrame(rows, PAGES).repartition(3), f"{scratch}/web")
    assert packages.agg({"records": "sum"}).first()[0] == len(rows)
    got = archives.read_archives(packages).collect()
    assert len(got) == len(rows)
    text = {r[0]: (r[2] or "").encode() for r in rows}
    largest = {}
    for i, payload in text.items():
        largest[payload] = max(largest.get(payload, -1), -1 if i is None else i)
    for r in got:
        payload = text[r["record_id"]]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), archives.digest(payload))
        owner = largest[payload]
        if r["record_id"] in (None, owner):
            assert (r["record_type"], r["refers_to"], r["payload"]) == ("response", None, payload)
        else:
            assert (r["record_type"], r["refers_to"], r["payload"]) == ("revisit", owner, None)
    assert {r["url"] for r in got if r["record_id"] == 500} == {None}


def test_small_payloads_are_written_in_full(spark, scratch):
    pages = spark.createDataFrame([(1, "", "ab", ""), (2, "", "ab", ""), (3, "", "abcd", ""), (4, "", "abcd", "")], PAGES)
    got = archives.read_archives(archives.write_archives(pages, f"{scratch}/web", revisit_bytes=3)).collect()
    assert {r["record_id"]: r["refers_to"] for r in got} == {1: None, 2: None, 3: 4, 4: None}
    assert archives.read_archives(archives.write_archives(pages.limit(0), f"{scratch}/none")).count() == 0


@pytest.mark.parametrize("wide", [False, True])
def test_directory_and_ranges(monkeypatch, wide):
    if wide:  # makes the writer use the 64-bit directory for small files
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        package.comment = b"a comment"
        for name in ("archive/é.warc.gz", "indexes/a"):
            with package.open(name, "w", force_zip64=wide) as member:
                member.write(name.encode() * 50)
        package.writestr("packed", "z" * 999, zipfile.ZIP_DEFLATED)
    assert (b"PK\x06\x07" in out.getvalue()) == wide
    file = pa.BufferReader(out.getvalue())
    members = {m.name: m for m in archives.zip_members(file)}
    for name in ("archive/é.warc.gz", "indexes/a"):
        start, length = archives.stored_range(file, members[name])
        assert out.getvalue()[start:start + length] == name.encode() * 50
    with pytest.raises(ValueError, match="compressed"):
        archives.stored_range(file, members["packed"])
    with pytest.raises(ValueError, match="directory"):
        archives.zip_members(pa.BufferReader(b"no archive"))
