"""Web archives with an index: WARC files written by tasks, read back by byte range.

Writing stores each page as a WARC record, one gzip member per record, and
yields one index row with file, offset, length, URL and payload digest. Of
pages with equal payloads the one with the largest id is a full response; the
others become revisit records that refer to it and keep its HTTP headers, so
payload length and digest stay known.

Reading starts from the index. Any selection of its rows is sorted by file and
offset, neighbouring ranges are joined into one read, and each record is
unpacked from its own bytes. Large files are split over tasks by offset.

NULL pages are empty payloads. NULL URLs are written as empty. Rows that repeat
the largest id of equal payloads are all responses; NULL ids are always responses.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.llm import shared_files
from tamiz.llm.batches import text_chunks
from tamiz.session import work_folder

FILE_BYTES = 1 << 30  # a new archive begins beyond this size
SPLIT_BYTES = 64 << 20  # archives are read in tasks of about this size
READ_BYTES = 8 << 20  # most bytes joined into one read
GAP_BYTES = 64 << 10  # unselected bytes that are read along rather than skipped
INDEX = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_digest", pa.string()),
                   ("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One gzip member with a response record, or a revisit of page ``refers_to`` without the payload."""
    http = _HTTP % len(payload)
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%')}",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of a record's bytes."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    warc = dict(re.findall(r"^([^:\r\n]+): ?(.*?)\r?$", head.decode(), re.M))
    http_head, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, dict(re.findall(r"^([^:\r\n]+): ?(.*?)\r?$", http_head.decode(), re.M)), payload


def _revisits(pages: DataFrame, folder: str) -> DataFrame:
    """(id, digest, refers_to) of all pages whose payload a page with a larger id has too."""
    spark = pages.sparkSession
    pages.select("id", F.sha1("html").alias("digest")).write.parquet(f"{folder}/digests")
    digests = spark.read.parquet(f"{folder}/digests")
    digests.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter(
        "n > 1").drop("n").write.parquet(f"{folder}/shared")
    digests.join(spark.read.parquet(f"{folder}/shared"), "digest").filter("id < refers_to").distinct().write.parquet(
        f"{folder}/revisits")
    return spark.read.parquet(f"{folder}/revisits")


def write_archives(pages: DataFrame, folder: str | None = None, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> DataFrame:
    """Write one record per row of ``pages`` to archives below ``folder`` and return their index.

    The index is also stored, as Parquet, in ``<folder>/index``.
    """
    spark = pages.sparkSession
    folder = folder or work_folder(spark, "warc")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    revisits = _revisits(rows, folder)
    rows = rows.withColumn("digest", F.sha1("html")).join(revisits, ["id", "digest"], "left").select(
        "id", "url", "html", "refers_to")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, n_files, file, offset, path = uuid.uuid4().hex, 0, None, 0, ""
        for piece, payloads in text_chunks(batches, 2):
            index = []
            ids, urls, refers = (piece.column(c).to_pylist() for c in (0, 1, 3))
            for page_id, url, payload, refers_to in zip(ids, urls, payloads, refers):
                if file is None or offset >= FILE_BYTES:
                    if file:
                        file.close()
                    path = f"{folder}/archives/pages-{TaskContext.get().partitionId():05d}-{name}-{n_files:03d}.warc.gz"
                    file, offset, n_files = shared_files.create(path), 0, n_files + 1
                member = record(page_id, url, payload, refers_to)
                file.write(member)
                index.append((page_id, url, payload_digest(payload), path, offset, len(member)))
                offset += len(member)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*index), INDEX)], schema=INDEX)
        if file:
            file.close()

    rows.mapInArrow(run, "page_id long, url string, payload_digest string, path string, offset long, length long") \
        .write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def ranges(rows: Iterator[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Join (path, offset, length) rows, sorted, into reads: path, start, stop and the records inside."""
    path, start, stop, inside = None, 0, 0, []
    for p, offset, length in rows:
        if p != path or offset > stop + GAP_BYTES or offset + length > start + READ_BYTES:
            if inside:
                yield path, start, stop, inside
            path, start, stop, inside = p, offset, offset, []
        stop = max(stop, offset + length)
        inside.append((offset, length))
    if inside:
        yield path, start, stop, inside


def read_records(index: DataFrame) -> DataFrame:
    """The records that the rows of ``index`` point at.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes`` and ``payload_digest`` (of the
    payload as read; for revisits, which have none, as their headers state them) and ``payload`` (NULL for revisits).
    """
    block = F.floor(F.col("offset") / SPLIT_BYTES)
    # The index is narrow, so Spark can't tell from its size how much there is to read.
    tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // SPLIT_BYTES
    rows = index.select("path", "offset", "length").repartition(tasks, "path", block).sortWithinPartitions("path", "offset")
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.binary())])

    def page_of(value: str | None) -> int | None:
        found = re.search(r"page:(-?\d+)", value or "")
        return int(found[1]) if found else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        opened, file = None, None
        for path, start, stop, inside in ranges(places):
            if path != opened:
                opened, file = path, shared_files.open_at(path)
            data = file.read_at(stop - start, start)
            out = []
            for offset, length in inside:
                warc, http, payload = parse(data[offset - start:offset - start + length])
                revisit = warc["WARC-Type"] == "revisit"
                size, digest = (int(http["Content-Length"]), warc["WARC-Payload-Digest"].removeprefix("sha1:")) \
                    if revisit else (len(payload), payload_digest(payload))
                out.append((page_of(warc["WARC-Record-ID"]), warc["WARC-Target-URI"], warc["WARC-Type"],
                            page_of(warc.get("WARC-Refers-To")), size, digest, None if revisit else payload))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    return rows.mapInArrow(run, "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                                "payload_digest string, payload binary")
