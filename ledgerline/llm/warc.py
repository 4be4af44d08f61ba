"""Web pages in WARC archives compressed with Zstandard, written and read by Spark tasks.

An archive (``.warc.zst``) starts with a skippable frame that holds a dictionary,
trained on the archive's first records. Every record follows as a frame of its own,
so single records can be read by their offset, and small pages still compress well.

A page whose payload another page has as well is stored once: the largest id
keeps it in a ``response`` record, and the others are ``revisit`` records that refer to
that one. They keep the HTTP header, which states the payload's length.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.shared import stored

# Uncompressed bytes after which a task starts another archive.
ARCHIVE_BYTES = 256 << 20
# Records that a dictionary is trained on, at most, and its size.
SAMPLE_RECORDS = 200
SAMPLE_BYTES = 2 << 20
DICTIONARY_BYTES = 32 << 10
DICTIONARY_FRAME = 0x184D2A5D
ZSTD_FRAME = b"\x28\xb5\x2f\xfd"
READ_BYTES = 32 << 10
# A payload that makes up more than one row in so many counts as common.
COMMON_SHARE = 200

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVE_COLUMNS = "archive string, records long, bytes long"
RECORD_COLUMNS = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(uri: str) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d*)>", uri)
    if not found:
        raise ValueError(f"unknown record id {uri}")
    return int(found[1]) if found[1] else None


def pack_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, which leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", record_uri(page_id)), ("WARC-Date", date)]
    if url is not None:
        # White space and control characters would end or split the field.
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url)))
    if refers_to is not None:
        fields += [("WARC-Profile", SAME_PAYLOAD), ("WARC-Refers-To", record_uri(refers_to))]
    fields += [("WARC-Payload-Digest", "sha1:" + payload_digest(payload)), ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip(" \t") for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:])}


def unpack_record(record: bytes) -> tuple:
    """The columns of a record. Raises ``ValueError`` if a header, a length or the digest is missing or wrong."""
    head, blank, rest = record.partition(b"\r\n\r\n")
    if not blank or not head.startswith((b"WARC/1.0\r\n", b"WARC/1.1\r\n")):
        raise ValueError("not a WARC record")
    fields = _fields(head)
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length", "warc-payload-digest"} - fields.keys()
    if missing:
        raise ValueError(f"record without {', '.join(sorted(missing))}")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']}: block is not {length} bytes long")
    http, blank, payload = rest[:length].partition(b"\r\n\r\n")
    n_bytes = int(_fields(http)["content-length"])
    kind, digest, refers_to = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:"), None
    if kind == "revisit":
        refers_to, payload = page_of(fields["warc-refers-to"]), None
    elif kind != "response":
        raise ValueError(f"{fields['warc-record-id']}: unexpected type {kind}")
    elif len(payload) != n_bytes or payload_digest(payload) != digest:
        raise ValueError(f"{fields['warc-record-id']}: payload does not fit its length and digest")
    return page_of(fields["warc-record-id"]), fields.get("warc-target-uri"), kind, n_bytes, digest, refers_to, payload


def train_dictionary(records: list[bytes]) -> bytes:
    """A dictionary for records like these; too few to train on serve as one themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=512, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[:DICTIONARY_BYTES]


class ArchiveWriter:
    """Writes one archive; the first records wait until the dictionary is made."""

    def __init__(self, path: str):
        filesystem, name = FileSystem.from_uri(path)
        filesystem.create_dir(name.rpartition("/")[0], recursive=True)
        self.path, self.file = path, filesystem.open_output_stream(name, compression=None)
        self.waiting, self.compressor = [], None
        self.records = self.bytes = 0

    def add(self, record: bytes) -> None:
        self.records += 1
        self.bytes += len(record)
        if self.compressor:
            self.file.write(self.compressor.compress(record))
            return
        self.waiting.append(record)
        if len(self.waiting) == SAMPLE_RECORDS or self.bytes >= SAMPLE_BYTES:
            self._start()

    def _start(self) -> None:
        dictionary = train_dictionary(self.waiting)
        self.file.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
        self.compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True)
        for record in self.waiting:
            self.file.write(self.compressor.compress(record))
        self.waiting = []

    def close(self) -> None:
        if not self.compressor:
            self._start()
        self.file.close()


def read_archive(path: str) -> Iterator[bytes]:
    """The archive's records, one frame at a time."""
    filesystem, name = FileSystem.from_uri(path)
    with filesystem.open_input_stream(name, compression=None) as file:
        rest, dictionary = file.read(8), None
        if len(rest) == 8 and struct.unpack("<I", rest[:4])[0] == DICTIONARY_FRAME:
            (size,) = struct.unpack("<I", rest[4:])
            dictionary = file.read(size)
            if len(dictionary) != size:
                raise ValueError(f"{path}: dictionary is cut off")
            if dictionary.startswith(ZSTD_FRAME):
                dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
            rest = b""
        decompressor = zstandard.ZstdDecompressor(dict_data=dictionary and zstandard.ZstdCompressionDict(dictionary))
        while rest := rest or file.read(READ_BYTES):
            frame, parts = decompressor.decompressobj(), []
            while not frame.eof:
                if not rest:
                    raise ValueError(f"{path}: last record is cut off")
                parts.append(frame.decompress(rest))
                rest = frame.unused_data if frame.eof else file.read(READ_BYTES)
            yield b"".join(parts)


def _write(path: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = None

        def close() -> pa.RecordBatch:
            archive.close()
            return pa.RecordBatch.from_pydict({"archive": [archive.path], "records": [archive.records], "bytes": [archive.bytes]})

        for batch in batches:
            for page_id, url, payload, refers_to in zip(*batch.columns, strict=True):
                # A task that runs again writes new files; only those of the run that ends are listed.
                archive = archive or ArchiveWriter(f"{path}/{uuid.uuid4().hex}.warc.zst")
                archive.add(pack_record(page_id.as_py(), url.as_py(), payload.as_py(), refers_to.as_py(), date))
                if archive.bytes >= ARCHIVE_BYTES:
                    yield close()
                    archive = None
        if archive:
            yield close()

    return run


def find_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Rows (id, digest, refers_to) for the pages of ``pages(id, digest, n_bytes)`` whose payload a larger id has as well.

    The few payloads that make up a large share of all rows are joined without a shuffle.
    """
    known = pages.where(F.col("id").isNotNull() & (F.col("n_bytes") >= min_bytes)).select("id", "digest")
    counts = stored(known.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1"), "shared-payloads")
    total = counts.agg(F.sum("n")).first()[0] or 0
    is_common = F.col("n") * COMMON_SHARE > total
    # At most COMMON_SHARE rows, whatever the size of the table.
    common = F.broadcast(counts.where(is_common).drop("n"))
    rare = known.join(common, "digest", "left_anti").join(counts.where(~is_common).drop("n"), "digest")
    return known.join(common, "digest").unionByName(rare).where("id < refers_to").select("id", "digest", "refers_to").distinct()


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", min_bytes: int = 0, date: datetime | None = None) -> None:
    """Writes a record per row of ``pages`` into archives under ``path``, and a table of the archives to ``path``/index.

    Of rows with equal payloads of at least ``min_bytes`` bytes, the largest id is stored
    in full, and the others refer to it. A null page is empty. Rows without an id are
    stored in full and never referred to; rows that repeat the largest id are all
    stored. ``date`` is when the pages were fetched, by default now. White space in a URL is
    percent-encoded; a null URL is left out. Other columns are ignored.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload")).withColumn("digest", F.unhex(F.sha1("payload")))
    narrow = stored(rows.select("id", "digest", F.octet_length("payload").alias("n_bytes")), "payload-digests")
    revisits = stored(find_revisits(narrow, min_bytes), "revisits")
    fetched = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = rows.join(revisits, ["id", "digest"], "left").select("id", "url", "payload", "refers_to")
    records.mapInArrow(_write(path, fetched), ARCHIVE_COLUMNS).write.parquet(f"{path}/index")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in RECORD_COLUMNS.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    for batch in batches:
        for path in batch.column(0).to_pylist():
            rows, size = [], 0
            for record in read_archive(path):
                rows.append(unpack_record(record))
                size += len(record)
                if size >= SAMPLE_BYTES:
                    yield pack(rows)
                    rows, size = [], 0
            if rows:
                yield pack(rows)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives that ``write_warc`` listed under ``path``: a row of ``RECORD_COLUMNS`` each.

    Length and digest are those of the full payload; ``payload`` is null in a revisit.
    A record with a missing header or a wrong length or digest fails the read.
    """
    archives = spark.read.schema(ARCHIVE_COLUMNS).parquet(f"{path}/index")
    return archives.select("archive").repartition(max(1, archives.count())).mapInArrow(_read, RECORD_COLUMNS)
