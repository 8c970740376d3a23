"""Archives of web pages, written and read back."""

import base64
import hashlib
import io

import pyarrow.fs
import pytest
import zstandard

from tidewater.llm import warc
from tidewater.session import new_run_dir

SCHEMA = "page_id long, url string, html string, digest string, archive int"


@pytest.fixture(scope="module")
def pages():
    """Made-up pages: nulls, empty ones, copies, a negative id, line breaks in an address, a long page, a repeated row."""
    odd = [(1, "http://a.example/", None), (2, None, ""), (3, "http://b.example/ä b\r\nX: y", "WARC/1.1\r\n\r\n"), (-4, "", "<p>copy</p>"), (2**40, "u", "<p>copy</p>"),
           (6, "u", "🙂" * 300_000), (7, "u", "<p>twice</p>"), (7, "u", "<p>twice</p>"), (None, "u", "<p>copy</p>"), (8, "u", "<p>copy</p>")]
    return odd + [(100 + k, f"http://c.example/{k}", f"<html><body><h1>Page {k % 90}</h1>{'<p>text</p>' * (k % 9)}</body></html>") for k in range(300)]


@pytest.mark.parametrize("least_bytes,archive_bytes", [(0, warc.ARCHIVE_BYTES), (12, 5000)])
def test_round_trip(spark, pages, least_bytes, archive_bytes):
    table = spark.createDataFrame([(*p, "kept?", 1) for p in pages], SCHEMA).repartition(3)
    written = warc.write_archives(table, new_run_dir(spark, "warc"), least_bytes, archive_bytes)
    assert written.agg({"records": "sum"}).first()[0] == len(pages)
    last = {}
    for page, _, html in pages:
        last[html or ""] = max(last.get(html or "", -2**63), -2**63 if page is None else page)
    expected = []
    for page, url, html in pages:
        text, data = html or "", (html or "").encode()
        other = last[text] if page is not None and page != last[text] and len(data) >= least_bytes else None
        address = url and url.replace(" ", "%20").replace("\r", "%0D").replace("\n", "%0A")
        expected.append((page, address, "response" if other is None else "revisit", other, base64.b32encode(hashlib.sha1(data).digest()).decode(), len(data), data if other is None else None))
    found = [(*r[:6], r[6] and bytes(r[6]) if r[6] is not None else None) for r in warc.read_archives(written, batch_bytes=1000).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_records_are_frames_behind_a_dictionary(spark, pages):
    table = spark.createDataFrame([(*p, "kept?", 1) for p in pages], SCHEMA).coalesce(1)
    archive = warc.write_archives(table, new_run_dir(spark, "warc")).first().archive
    store, path = pyarrow.fs.FileSystem.from_uri(archive)
    data = store.open_input_file(path).read()
    size = int.from_bytes(data[4:8], "little")
    assert data[:4] == warc.DICTIONARY_FRAME and data[8:12] == (0xEC30A437).to_bytes(4, "little")
    first = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8 : 8 + size])).decompressobj().decompress(data[8 + size :])
    assert first.startswith(b"WARC/1.1\r\n") and first.endswith(b"\r\n\r\n") and first.count(b"WARC-Record-ID") == 1


def test_damage_is_noticed():
    record = warc.warc_record(1, "u", b"payload", "A" * 32, None, "2024-01-01T00:00:00Z")
    with pytest.raises(ValueError, match="damaged"):
        list(warc.read_records(io.BytesIO(zstandard.compress(record))))


def test_no_pages_give_no_archive(spark):
    written = warc.write_archives(spark.createDataFrame([], SCHEMA), new_run_dir(spark, "warc"))
    assert written.count() == 0 and warc.read_archives(written).collect() == []
