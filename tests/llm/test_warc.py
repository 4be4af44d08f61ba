"""WARC archives: an exact round trip, damaged archives, and pages with odd values."""

from __future__ import annotations

import base64
import glob
import hashlib
import struct

import pytest
import zstandard

from ledgerline.llm.warc import DICTIONARY_FRAME, ArchiveWriter, pack_record, read_archive, read_warc, unpack_record, write_warc

DATE = "2024-01-01T00:00:00Z"


def test_round_trip(spark, scratch):
    html = ["<p>one</p>", "", None, "ñ 😀\r\n\r\nWARC/1.1\r\n", "x" * 3_000_000, "<p>one</p>", "<p>two</p>"] + ["<p>common</p>"] * 400
    pages = [(i, "https://a.example/ b\r\nX: y" if i % 2 else None, h, 1, "x") for i, h in enumerate(html)]
    pages += [pages[6], (None, "u", "<p>one</p>", 1, "x"), (6, "u", "<p>common</p>", 1, "x")]
    write_warc(spark.createDataFrame(pages, "page_id long, url string, html string, digest int, payload string").repartition(5), f"{scratch}/w")
    got = read_warc(spark, f"{scratch}/w").collect()
    last = {}
    for i, _, h, *_ in pages:
        if i is not None:
            last[h or ""] = max(i, last.get(h or "", i))
    expected = []
    for i, u, h, *_ in pages:
        data = (h or "").encode()
        seen = i is not None and i < last[h or ""]
        url = u and u.replace(" ", "%20").replace("\r\n", "%0D%0A")
        expected.append((i, url, "revisit" if seen else "response", len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), last[h or ""] if seen else None, None if seen else data))
    assert sorted(map(str, ((*r[:6], r[6] if r[6] is None else bytes(r[6])) for r in got))) == sorted(map(str, expected))


def test_short_payloads_are_stored_in_full(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    write_warc(pages, f"{scratch}/w", min_bytes=3)
    assert {r.page_id: r.refers_to for r in read_warc(spark, f"{scratch}/w").collect()} == {1: None, 2: None, 3: 4, 4: None}


def test_no_pages(spark, scratch):
    write_warc(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/w")
    assert read_warc(spark, f"{scratch}/w").collect() == []


def test_archive_layout(scratch):
    records = [pack_record(i, "u", f"<p>page {i}</p>".encode() * 9, None, DATE) for i in range(1000)]
    archive = ArchiveWriter(f"{scratch}/a.warc.zst")
    for r in records:
        archive.add(r)
    archive.close()
    data = open(glob.glob(f"{scratch}/*.zst")[0], "rb").read()
    magic, size = struct.unpack_from("<II", data)
    assert magic == DICTIONARY_FRAME
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8 : 8 + size]))
    first = decompressor.decompressobj()
    assert first.decompress(data[8 + size :]) == records[0]
    assert decompressor.decompressobj().decompress(first.unused_data) == records[1]
    assert list(read_archive(f"{scratch}/a.warc.zst")) == records
    packed = zstandard.compress(data[8 : 8 + size])
    variants = {"packed": struct.pack("<II", magic, len(packed)) + packed + data[8 + size :], "plain": b"".join(map(zstandard.compress, records[:3]))}
    for name, content in variants.items():
        open(f"{scratch}/{name}", "wb").write(content)
    assert list(read_archive(f"{scratch}/packed")) == records
    assert list(read_archive(f"{scratch}/plain")) == records[:3]
    open(f"{scratch}/cut", "wb").write(data[:-5])
    with pytest.raises(ValueError, match="cut off"):
        list(read_archive(f"{scratch}/cut"))


@pytest.mark.parametrize("old,new", [(b"WARC/1.1", b"WARC/9.9"), (b"WARC-Date", b"WARC-Then"), (b"<p>", b"<P>"), (b"</p>", b"</p>."), (b"Length: 8\r", b"Length: 7\r"), (b": response", b": request ")])
def test_damaged_records_are_refused(old, new):
    record = pack_record(1, "u", b"<p>a</p>", None, DATE)
    assert unpack_record(record)[0] == 1
    assert old in record
    with pytest.raises(ValueError):
        unpack_record(record.replace(old, new, 1))
