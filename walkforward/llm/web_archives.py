"""Web pages as WARC records in ZIP packages: written by many tasks, read back by range.

A package holds ``archive/data.warc.gz``, whose records are compressed one by
one, and ``indexes/index.cdxj``, which says where each record lies.  Both are
stored in the package without further compression, so a record can be read
from its place without unpacking anything else.
"""

from __future__ import annotations

import datetime
import gzip
import io
import itertools
import json
import re
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walkforward.llm.zip_directory import Span, read_members
from walkforward.session import cut_lineage

#: Bytes of records after which a new package is begun, and bytes that one request to a package reads.
PACKAGE_BYTES, READ_BYTES = 512 * 2**20, 4 * 2**20
#: Parts of a package that different tasks may read, and bytes of payload handed on at once.
BLOCK_BYTES, BATCH_BYTES = 16 * 2**20, 16 * 2**20
#: A payload that more than this share of all repeated ones have is looked up from a small table: there are 1000 such at most.
COMMON_SHARE = 1000

RECORD_ID = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

PAGE = pa.schema([("id", pa.string()), ("url", pa.string()), ("payload", pa.binary()), ("digest", pa.string()), ("refers_to", pa.string())])
RECORD = pa.schema([("archive", pa.string()), ("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.string()),
                    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
RECORD_COLUMNS = "archive string, record_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def with_first_copy(pages: DataFrame, least: int) -> DataFrame:
    """``pages`` (id, payload, digest, ...) with ``first_id``: the smallest id with the same payload, if others have it too.

    Payloads under ``least`` bytes have none.  Payloads that very many pages
    share are matched where the pages lie, so no task gets all of their pages.
    """
    copies = cut_lineage(pages.where(F.octet_length("payload") >= least).groupBy("digest")
                         .agg(F.count("*").alias("n"), F.min("id").alias("first_id")).where("n > 1"))
    common = F.col("n") * COMMON_SHARE > (copies.agg(F.sum("n")).first()[0] or 0)
    often = copies.where(common).select(F.col("digest").alias("often_digest"), F.col("first_id").alias("often_id"))
    seldom = copies.where(~common).select(F.col("digest").alias("key"), "first_id")
    matched = pages.join(F.broadcast(often), F.col("digest") == F.col("often_digest"), "left")
    # Pages that are matched already need no partner, only a place of their own.
    key = F.when(F.col("often_digest").isNull(), F.col("digest")).otherwise(F.monotonically_increasing_id().cast("string"))
    return (matched.withColumn("key", key).join(seldom, "key", "left")
            .select(*pages.columns, F.coalesce("often_id", "first_id").alias("first_id")))


def warc_record(page: dict, written: str) -> bytes:
    """One page as a response record or, if it refers to another, as a revisit record without the payload."""
    header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}\r\n\r\n".encode()
    block = header if page["refers_to"] else header + page["payload"]
    fields = {
        "WARC-Type": "revisit" if page["refers_to"] else "response", "WARC-Record-ID": f"<{page['id']}>", "WARC-Date": written,
        "WARC-Target-URI": page["url"] and re.sub(r"[\x00-\x20\x7f]", lambda sign: f"%{ord(sign[0]):02X}", page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Refers-To": page["refers_to"] and f"<{page['refers_to']}>", "WARC-Profile": page["refers_to"] and _PROFILE,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def write_package(out: pa.NativeFile, pages: Iterator[dict], written: str, most: int) -> int:
    """Write pages to one package until it holds ``most`` bytes or no page is left; returns the number of records."""
    lines, at = [], 0
    with zipfile.ZipFile(out, "w") as package:
        with package.open("archive/data.warc.gz", "w", force_zip64=True) as member:
            for page in pages:
                record = gzip.compress(warc_record(page, written), mtime=0)
                member.write(record)
                place = {"url": page["url"], "filename": "data.warc.gz", "offset": at, "length": len(record)}
                lines.append(f"{page['id']} {re.sub('[^0-9]', '', written)} {json.dumps(place)}\n")
                at += len(record)
                if at >= most:
                    break
        package.writestr("indexes/index.cdxj", "".join(sorted(lines)))
    return len(lines)


def archive_pages(pages: DataFrame, folder: str, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  least: int = 100, most: int = PACKAGE_BYTES) -> DataFrame:
    """Write every page as a WARC record to packages in ``folder``, which all executors share.

    Of pages with equal payloads of at least ``least`` bytes the one with the
    smallest id is written in full, and the others refer to it.  Each task
    streams its pages to packages of about ``most`` bytes.

    Returns the packages, one row each: path and records.  Only packages of
    tasks that ended are listed, so what a lost executor leaves behind is not
    read.  A missing text is an empty payload and a missing url is left out.
    Repeats of the row with the smallest id are written in full, too; a row
    without an id gets a random record id and is nobody's first copy unless no
    copy has an id.  An empty table gives no packages.
    """
    payload = F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    name = F.concat(F.lit(RECORD_ID), F.col("id").cast("string"))
    refers = F.when(~F.col("id").eqNullSafe(F.col("first_id")), F.concat(F.lit(RECORD_ID), F.col("first_id").cast("string")))
    named = with_first_copy(rows, least).select(F.coalesce(name, F.concat(F.lit("urn:uuid:"), F.expr("uuid()"))).alias("id"), "url", "payload", "digest", refers.alias("refers_to"))
    written = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root)
        left = (page for batch in batches for start in range(0, len(batch), 64) for page in batch.slice(start, 64).to_pylist())
        for first in left:
            name = f"pages-{uuid.uuid4().hex}.wacz"
            with files.open_output_stream(f"{root}/{name}") as out:
                records = write_package(out, itertools.chain([first], left), written, most)
            yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "records": records}])

    return cut_lineage(named.mapInArrow(write, "path string, records long"))


def indexed_spans(package: pa.NativeFile) -> Iterator[tuple[int, int]]:
    """Start and length of every record that a package's indexes list, and of each whole archive that none lists."""
    members = read_members(package)
    archives = {m.name.rpartition("/")[2]: m for m in members if re.search(r"\.warc(\.gz)?$", m.name)}
    if packed := [m.name for m in archives.values() if not m.stored]:
        raise ValueError(f"{packed[0]} is compressed within its package, so its records have no place of their own")
    listed = set()
    for index in members:
        if not re.search(r"\.cdxj?$", index.name):
            continue
        if not index.stored:
            raise ValueError(f"{index.name} is compressed within its package")
        for line in io.BufferedReader(Span(package, index.start, index.length), READ_BYTES):
            place = json.loads(line[line.index(b"{"):])
            archive = archives[place["filename"].rpartition("/")[2]]
            listed.add(archive.name)
            yield archive.start + int(place["offset"]), int(place["length"])
    yield from ((m.start, m.length) for m in archives.values() if m.name not in listed)


def warc_records(stream: io.BufferedReader) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record in a stream of plain or compressed records."""
    source = gzip.GzipFile(fileobj=stream) if stream.peek(2)[:2] == b"\x1f\x8b" else stream
    while line := source.readline():
        if not line.strip():
            continue
        fields = {}
        while line := source.readline().strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, source.read(int(fields["content-length"]))


def as_row(archive: str, fields: dict[str, str], block: bytes) -> dict:
    """One record as a row: the payload is the block without the HTTP header that precedes it."""
    header, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        header, _, payload = block.partition(b"\r\n\r\n")
    declared = re.search(rb"(?im)^content-length:\s*(\d+)", header)
    revisit = fields["warc-type"] == "revisit"
    return {
        "archive": archive, "record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"], "url": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None, "payload_digest": fields.get("warc-payload-digest"),
        "payload_bytes": (int(declared[1]) if declared else None) if revisit else len(payload), "payload": None if revisit else payload,
    }


def read_archives(packages: DataFrame, path_col: str = "path") -> DataFrame:
    """Every WARC record of the packages at the given paths, whoever wrote them.

    A first stage reads the packages' directories and indexes.  The records'
    places are then dealt out by blocks of the packages, so many tasks read a
    large package, each in the order of its records, and no package is
    unpacked or read as a whole.  An archive without an index is streamed by
    one task.

    Returns archive (its path), record_id, record_type, url, refers_to (a
    record id), payload_digest (as written, with the name of the algorithm),
    payload_bytes and payload.  A revisit has no payload; its payload_bytes are
    those that its HTTP header states.  A path listed twice is read once, and no
    paths give no rows.  A file that is no package, or one whose archive is
    compressed as a whole, stops the job with an error that says so.
    """
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in itertools.chain.from_iterable(batch.column("path").to_pylist() for batch in batches):
            files, name = FileSystem.from_uri(path)
            with files.open_input_file(name) as package:
                for spans in itertools.batched(indexed_spans(package), 10_000):
                    yield pa.RecordBatch.from_pylist([{"path": path, "start": start, "length": length} for start, length in spans])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = (span for batch in batches for span in batch.to_pylist())
        rows, size = [], 0
        for path, own in itertools.groupby(spans, key=lambda span: span["path"]):
            files, name = FileSystem.from_uri(path)
            with files.open_input_file(name) as package:
                for start, length in joined(own):
                    for fields, block in warc_records(io.BufferedReader(Span(package, start, length), READ_BYTES)):
                        rows.append(as_row(path, fields, block))
                        size += len(block)
                        if size >= BATCH_BYTES or len(rows) >= 10_000:
                            yield pa.RecordBatch.from_pylist(rows, RECORD)
                            rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD)

    paths = packages.where(F.col(path_col).isNotNull()).select(F.col(path_col).alias("path")).distinct()
    places = paths.mapInArrow(locate, "path string, start long, length long")
    # A fixed number of tasks: the places are few bytes, but what lies there is not.
    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = places.repartition(tasks, "path", F.floor(F.col("start") / BLOCK_BYTES)).sortWithinPartitions("path", "start")
    return dealt.mapInArrow(read, RECORD_COLUMNS)


def joined(spans: Iterator[dict]) -> Iterator[tuple[int, int]]:
    """Start and length of the ranges that adjoining spans, given in order, make up together."""
    start = end = None
    for span in spans:
        if span["start"] != end:
            if end is not None:
                yield start, end - start
            start = span["start"]
        end = span["start"] + span["length"]
    if end is not None:
        yield start, end - start
