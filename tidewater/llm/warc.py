"""Web pages as WARC archives, each compressed record by record with a dictionary of its own.

An archive (``.warc.zst``) begins with a skippable frame that holds a Zstandard dictionary, built
from records of that archive. One frame for each record follows, so that any record can be read alone.
A page whose content another page has too becomes a short revisit record.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import new_run_dir
from tidewater.tables import read_table

DICTIONARY_FRAME = (0x184D2A5D).to_bytes(4, "little")
DICTIONARY_BYTES, SAMPLE_BYTES = 1 << 16, 1 << 22
ARCHIVE_BYTES, READ_BYTES = 1 << 26, 1 << 20
FREQUENT_SHARE = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVE_DDL = "archive string, records long, bytes long"
RECORD_DDL = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def record_id(page_id: int | None) -> str:
    """A UUID that spells out the page's id; a random one for a page without id."""
    if page_id is None:
        return f"<urn:uuid:{uuid.uuid4()}>"
    digits = f"{page_id % 2**64:016x}"
    return f"<urn:uuid:{digits[:8]}-0000-8000-8000-0000{digits[8:]}>"


def page_of(record: str) -> int | None:
    found = re.fullmatch(r"<urn:uuid:(\w{8})-0000-8000-8000-0000(\w{8})>", record)
    return int.from_bytes(bytes.fromhex(found[1] + found[2]), signed=True) if found else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload if ``refers_to`` names a page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", record_id(page_id)), ("WARC-Date", date)]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    fields.append(("WARC-Payload-Digest", f"sha1:{digest}"))
    if refers_to is not None:
        fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", record_id(refers_to))]
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields), "\r\n"]).encode(errors="surrogateescape") + block + b"\r\n\r\n"


def _archives(records: Iterator[bytes], folder: str, archive_bytes: int) -> Iterator[tuple[str, int, int]]:
    """Write records to archives of about ``archive_bytes`` each before compression."""
    store, path = pyarrow.fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    record = next(records, None)
    while record is not None:
        first, size = [], 0
        while record is not None and size < min(SAMPLE_BYTES, archive_bytes):
            first.append(record)
            size += len(record)
            record = next(records, None)
        name, count, taken = f"pages-{uuid.uuid4().hex}.warc.zst", len(first), size
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            try:
                dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, first, k=200, d=8)
                out.write(DICTIONARY_FRAME + len(dictionary).to_bytes(4, "little") + dictionary.as_bytes())
            except zstandard.ZstdError:  # too few records to learn from; such an archive has no dictionary
                dictionary = None
            press = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
            for held in first:
                out.write(press.compress(held))
            while record is not None and taken < archive_bytes:
                out.write(press.compress(record))
                count, taken = count + 1, taken + len(record)
                record = next(records, None)
            written = out.tell()
        yield f"{folder}/{name}", count, written


def repeated_payloads(digests: DataFrame, least_bytes: int) -> DataFrame:
    """Pages that have the payload of a page with a greater id: page_id, digest, refers_to.

    Payloads that over a thousandth of all pages share are at most a thousand, so they are
    broadcast; the rest meets by shuffle, where no group is larger than that.
    """
    eligible = digests.where(F.col("payload_bytes") >= least_bytes).select("page_id", "digest")
    groups = eligible.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1")
    many = F.col("pages") * FREQUENT_SHARE > digests.count()
    frequent = F.broadcast(groups.where(many).drop("pages"))
    rest = eligible.join(frequent, "digest", "left_anti").join(groups.where(~many).drop("pages"), "digest")
    return eligible.join(frequent, "digest").unionByName(rest).where("page_id < refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) below ``folder``; the archives written.

    Of pages with equal html of at least ``least_bytes``, the one with the greatest id holds it and the
    others refer to that. A null html is an empty payload. A null url leaves its field out; control
    characters and spaces in one are percent-encoded. A page without an id is always stored in full.
    Repeated rows are repeated records. No rows give no archive. ``folder`` is one that all machines
    share, new for each call. A task that is run again writes other files; the returned rows name those that count.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    content = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    hashed = content.withColumn("digest", F.unhex(F.sha1("payload")))
    hashed.select("page_id", "digest", F.octet_length("payload").alias("payload_bytes")).write.parquet(f"{folder}/digests")
    known = spark.read.parquet(f"{folder}/digests")
    records = hashed.join(repeated_payloads(known, least_bytes), ["page_id", "digest"], "left")
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for page, url, payload, digest, refers_to in zip(*batch.columns):
                    yield warc_record(page.as_py(), url.as_py(), payload.as_py(), base64.b32encode(digest.as_py()).decode(), refers_to.as_py(), date)

        for archive, count, size in _archives(records(), f"{folder}/archives", archive_bytes):
            yield pa.RecordBatch.from_pylist([{"archive": archive, "records": count, "bytes": size}])

    records.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(run, ARCHIVE_DDL).write.parquet(f"{folder}/written")
    return spark.read.parquet(f"{folder}/written")


def _frames(source: io.RawIOBase) -> Iterator[bytes]:
    """The content of each frame of an archive."""
    data, reader = source.read(8), zstandard.ZstdDecompressor()
    if data[:4] == DICTIONARY_FRAME:
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(source.read(int.from_bytes(data[4:], "little"))))
        data = b""
    while data := data or source.read(READ_BYTES):
        frame, content = reader.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ValueError("an archive ends within a record")
            content.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else source.read(READ_BYTES)
        yield b"".join(content)


def _fields(head: bytes) -> dict[str, str]:
    """The named fields below the first line of a record or an HTTP message."""
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def read_records(source: io.RawIOBase) -> Iterator[tuple]:
    """All records of one archive, as RECORD_DDL describes them. A payload that doesn't match its digest is an error."""
    for record in _frames(source):
        head, block = record.split(b"\r\n\r\n", 1)
        fields = _fields(head)
        http, payload = block[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
        revisit, digest = fields["WARC-Type"] == "revisit", fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        yield (page_of(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"], page_of(fields["WARC-Refers-To"]) if revisit else None,
               digest, int(_fields(http)["Content-Length"]), None if revisit else payload)


def read_archives(archives: DataFrame, payloads: bool = True, batch_bytes: int = 1 << 24) -> DataFrame:
    """All records of the archives that the column ``archive`` names, one task for each archive.

    ``payload`` is null in revisit records, and everywhere without ``payloads``.
    """
    names = [f.split()[0] for f in RECORD_DDL.split(", ")]
    schema = pa.schema(list(zip(names, [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (a for batch in batches for a in batch.column(0).to_pylist()):
            store, path = pyarrow.fs.FileSystem.from_uri(archive)
            rows, size = [], 0
            with store.open_input_file(path) as source:
                for row in read_records(source):
                    rows.append(row if payloads else (*row[:-1], None))
                    size += 200 + len(rows[-1][-1] or b"")
                    if size > batch_bytes:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return archives.select("archive").repartition(max(1, archives.count())).mapInArrow(run, RECORD_DDL)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the ``pages`` table and list the records that the archives hold."""
    written = write_archives(read_table(spark, data_dir, "pages"), new_run_dir(spark, "warc"))
    return read_archives(written, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
