"""Web archives (WARC) and an index of their captures in two levels.

The archive holds one record per page, and a payload that several pages share only once.  The
index sorts the captures by host, from the top-level domain down, then path, and stores them in
compressed blocks.  A sparse directory with the first key of each block is searched by
bisection; then only the block and the record's own bytes are read.
"""

from __future__ import annotations

import bisect
import hashlib
import json
import re
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from locusforge.llm.scratch import Scratch

#: Payloads below this many bytes are stored each time.
MIN_SHARED_BYTES = 1000
#: Captures in one block of the index.
BLOCK_CAPTURES = 3000

CAPTURE = ("url_key string, page_id bigint, url string, record_type string, refers_to bigint, "
           "payload_bytes bigint, payload_digest string, archive string, offset bigint, length bigint")
_NAMES = [field.split()[0] for field in CAPTURE.split(", ")]
_ID = "<urn:page:%d>"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: str | None) -> str:
    """Sort key of a URL: reversed host, path and query, without scheme, port and fragment."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return f"){url}"
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()


def _record(page: Column, url: Column, payload: Column, digest: Column, refers_to: Column,
            date: str) -> Column:
    """One WARC record as text, without the line feed that the text writer adds."""
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                          "Content-Length: "), F.octet_length(payload), F.lit("\r\n\r\n"))
    block = F.when(refers_to.isNull(), F.concat(http, payload)).otherwise(http)
    kind = F.when(refers_to.isNull(), "WARC-Type: response\r\n").otherwise(F.concat(
        F.lit(f"WARC-Type: revisit\r\nWARC-Profile: {_PROFILE}\r\nWARC-Refers-To: "),
        F.format_string(_ID, refers_to), F.lit("\r\n")))
    target = F.coalesce(F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(url, r"\s", "%20"),
                                 F.lit("\r\n")), F.lit(""))
    return F.concat(
        F.lit("WARC/1.1\r\n"), kind, F.lit("WARC-Record-ID: "), F.format_string(_ID, page),
        F.lit(f"\r\nWARC-Date: {date}\r\n"), target, F.lit("WARC-Payload-Digest: sha1:"), digest,
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block), F.lit("\r\n\r\n"), block, F.lit("\r\n\r"))


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages (page_id, url, html)`` as WARC files below ``path``.

    Of the pages with equal payloads of at least ``MIN_SHARED_BYTES`` bytes, the one with the
    largest ``page_id`` is stored and the others refer to it.  A null html is an empty
    payload.  A row without a ``page_id`` has no name to be found by and is left out.
    """
    pages = pages.where("page_id is not null").select(
        F.col("page_id").cast("bigint"), "url", F.coalesce("html", F.lit("")).alias("html"))
    marks = pages.select("page_id", F.sha1("html").alias("digest"),
                         F.octet_length("html").alias("size")).distinct()
    stored = (marks.where(F.col("size") >= MIN_SHARED_BYTES).groupBy("digest")
              .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1"))
    # Written first: its real size then decides whether the join has to move any page.
    copies = Scratch(pages.sparkSession, "page-copies").save(
        marks.join(stored, "digest").where("page_id <> first").select("page_id", "first"), "copies")
    (pages.join(copies, "page_id", "left")
     .select(_record(F.col("page_id"), F.col("url"), F.col("html"), F.sha1("html"),
                     F.col("first"), date).alias("value"))
     .write.option("lineSep", "\n").option("maxRecordsPerFile", 20_000).text(path))


def _header(lines: bytes) -> dict[str, str]:
    pairs = (line.split(b":", 1) for line in lines.split(b"\r\n")[1:] if b":" in line)
    return {k.decode().strip().lower(): v.decode("utf-8", "replace").strip() for k, v in pairs}


def _page(urn: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(found[1]) if found else None


def parse_record(content: bytes, offset: int) -> tuple[dict, bytes, int]:
    """Header fields, block and total length of the record at ``offset``."""
    end = content.index(b"\r\n\r\n", offset)
    fields = _header(content[offset:end])
    size = int(fields["content-length"])
    return fields, content[end + 4:end + 4 + size], end + 4 + size + 4 - offset


def _captures(archive: str, content: bytes) -> Iterator[tuple]:
    offset = 0
    while offset < len(content):
        fields, block, length = parse_record(content, offset)
        http, _, payload = block.partition(b"\r\n\r\n")
        url, kind = fields.get("warc-target-uri"), fields["warc-type"]
        stored = kind == "response"
        yield (url_key(url), _page(fields["warc-record-id"]), url, kind,
               _page(fields.get("warc-refers-to")),
               len(payload) if stored else int(_header(http)["content-length"]),
               hashlib.sha1(payload).hexdigest() if stored
               else fields["warc-payload-digest"].removeprefix("sha1:"), archive, offset, length)
        offset += length


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row of ``CAPTURE`` for every record in the archives below ``path``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = pa.schema([(n, pa.string() if kind == "string" else pa.int64())
                           for n, kind in (f.split() for f in CAPTURE.split(", "))])
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"]):
                rows = list(_captures(archive.as_py(), content.as_py()))
                yield pa.record_batch([pa.array(c, t.type) for c, t in zip(zip(*rows), types)]
                                      if rows else [pa.array([], t.type) for t in types], schema=types)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInArrow(run, CAPTURE)


def write_index(captures: DataFrame, path: str) -> None:
    """Sort captures by key and write them as compressed blocks, with each block's first key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_CAPTURES):
                part = batch.slice(start, BLOCK_CAPTURES)
                lines = json.dumps(list(zip(*(c.to_pylist() for c in part.columns))))
                yield pa.record_batch(
                    [part["url_key"].slice(0, 1), pa.array([zlib.compress(lines.encode(), 3)])],
                    names=["first_key", "captures"])

    (captures.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
     .mapInArrow(run, "first_key string, captures binary").write.parquet(path))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """All captures of an index."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["captures"].to_pylist():
                columns = list(zip(*json.loads(zlib.decompress(block))))
                yield pa.record_batch(
                    [pa.array(c, pa.string() if n in _TEXT else pa.int64())
                     for n, c in zip(_NAMES, columns)], names=_NAMES)

    return spark.read.parquet(path).select("captures").mapInArrow(run, CAPTURE)


_TEXT = {f.split()[0] for f in CAPTURE.split(", ") if f.endswith("string")}


class CaptureIndex:
    """Point lookups in an index: bisect the directory, read one block, then one record.

    The directory is held in memory: one key per ``BLOCK_CAPTURES`` captures.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.blocks = spark, spark.read.parquet(path)
        self.keys = [r.first_key for r in self.blocks.select("first_key").orderBy("first_key").collect()]

    def find(self, url: str) -> list[dict]:
        """Captures of ``url``, by ``page_id``."""
        key = url_key(url)
        # A key may begin in the block before the first that starts with it.
        low = max(bisect.bisect_left(self.keys, key) - 1, 0)
        high = bisect.bisect_right(self.keys, key)
        found = []
        if high:
            near = self.blocks.where(F.col("first_key").between(self.keys[low], self.keys[high - 1]))
            for block in near.toLocalIterator():
                rows = json.loads(zlib.decompress(bytes(block.captures)))
                found += [dict(zip(_NAMES, r)) for r in rows if r[0] == key]
        return sorted(found, key=lambda c: c["page_id"])

    def payload(self, capture: dict) -> bytes:
        """Read a stored payload by its byte range in the archive."""
        jvm = self.spark._jvm
        file = jvm.org.apache.hadoop.fs.Path(capture["archive"])
        stream = file.getFileSystem(self.spark._jsc.hadoopConfiguration()).open(file)
        try:
            stream.seek(capture["offset"])
            record = jvm.org.apache.commons.io.IOUtils.toByteArray(stream, capture["length"])
        finally:
            stream.close()
        return parse_record(bytes(record), 0)[1].partition(b"\r\n\r\n")[2]


def archive_pages(pages: DataFrame, path: str) -> DataFrame:
    """Archive ``pages`` below ``path``, index the archives, and return what the index holds."""
    spark = pages.sparkSession
    write_archives(pages, f"{path}/archives")
    write_index(read_archives(spark, f"{path}/archives"), f"{path}/index")
    return read_index(spark, f"{path}/index")
