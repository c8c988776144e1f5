"""Pages written to archives and read back, and packages of other writers."""

import gzip
import hashlib
import random
import zipfile

import pyarrow as pa
import pytest

from walkforward.llm.web_archives import archive_pages, read_archives
from walkforward.llm.zip_directory import read_members

COLUMNS = "page_id long, url string, html string, payload int, digest string, key string"


def test_pages_come_back_as_written(spark, tmp_path):
    rng = random.Random(13)
    common, texts = "é" * 60, [rng.choice("abc") * rng.randrange(90, 110) for _ in range(60)]
    texts = {i: t for i, t in enumerate(texts + [common] * 900 + ["", None, " ", "x" * 3_000_000, "\r\n\r\nWARC/1.1\r\n" * 20, "\0 ퟿ 🙂" * 50])}
    rows = [(i, rng.choice([f"http://a.com/{i}", "http://b.net/ä b\r\nX: 1", None]), t, 0, "", "") for i, t in texts.items()]
    pages = spark.createDataFrame([*rows, (None, None, common, 0, "", ""), rows[70]], COLUMNS).repartition(5)
    packages = archive_pages(pages, str(tmp_path), most=20_000)
    records = read_archives(packages).collect()
    assert len(records) == len(texts) + 2 and sum(r.records for r in packages.collect()) == len(records) and packages.count() > 5

    content = {i: (t or "").encode() for i, t in texts.items()}
    first = {}
    for i, text in content.items():
        first.setdefault(text, i)
    for r in records:
        i = int(r.record_id.removeprefix("urn:page:")) if r.record_id.startswith("urn:page:") else None
        text = content.get(i, common.encode())
        refers = first[text] if len(text) >= 100 and first[text] != i else None
        assert r.refers_to == (None if refers is None else f"urn:page:{refers}") and r.payload_bytes == len(text)
        assert r.payload == (text if refers is None else None) and r.record_type == ("response" if refers is None else "revisit")
        assert r.payload_digest == f"sha256:{hashlib.sha256(text).hexdigest()}"
    assert {r.url for r in records} >= {None, "http://b.net/ä%20b%0D%0AX:%201"}
    assert read_archives(archive_pages(pages.limit(0), str(tmp_path))).collect() == []


@pytest.mark.parametrize("wide", [False, True])
def test_directory_equals_that_of_the_standard_library(tmp_path, monkeypatch, wide):
    if wide:  # every size and place goes to the ZIP64 fields
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 1)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    content = {"archive/a.warc": b"a" * 500, "indexes/ü.cdxj": b"PK\x05\x06" * 9, "empty": b"", "deep/er": b"z" * 70_000}
    with zipfile.ZipFile(tmp_path / "p.zip", "w") as package:
        package.comment = b"a comment"
        for n, (name, data) in enumerate(content.items()):
            package.writestr(name, data, zipfile.ZIP_DEFLATED if n == 3 else zipfile.ZIP_STORED)
    data = (tmp_path / "p.zip").read_bytes()
    members = read_members(pa.BufferReader(data))
    assert [m.name for m in members] == list(content) and [m.stored for m in members] == [True, True, True, False]
    assert all(data[m.start:m.start + m.length] == content[m.name] for m in members if m.stored)
    with pytest.raises(ValueError, match="not a ZIP package"):
        read_members(pa.BufferReader(b"no package"))


def test_archives_without_an_index_and_compressed_ones(spark, tmp_path):
    # Made-up records as another tool may write them: plain text, a resource without HTTP header, no index.
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:%d>\r\nContent-Length: 4\r\n\r\nab\r\n\r\n\r\n"
    for name, archive, method in [("plain", "archive/d.warc", zipfile.ZIP_STORED), ("packed", "archive/d.warc", zipfile.ZIP_DEFLATED)]:
        with zipfile.ZipFile(tmp_path / f"{name}.wacz", "w", method) as package:
            package.writestr(archive, b"".join(record % n for n in range(3)))
            package.writestr("archive/e.warc.gz", gzip.compress(record % 3) + gzip.compress(record % 4), zipfile.ZIP_STORED)
    path = spark.createDataFrame([(str(tmp_path / "plain.wacz"),), (None,), (str(tmp_path / "plain.wacz"),)], "path string")
    assert sorted((r.record_id, r.payload, r.payload_digest) for r in read_archives(path).collect()) == [(f"urn:x:{n}", b"ab\r\n", None) for n in range(5)]
    with pytest.raises(Exception, match="compressed within its package"):
        read_archives(spark.createDataFrame([(str(tmp_path / "packed.wacz"),)], "path string")).collect()
