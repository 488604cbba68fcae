"""Web archives (WARC): pages written as records, and records read back over an index of their places."""

from __future__ import annotations

import base64
import datetime
import gzip
import hashlib
import re
import string
import urllib.parse
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualimetry.plans.storage import new_run_dir

#: A new archive is begun after this many bytes.
ARCHIVE_BYTES = 1 << 30
#: Records are read together in ranges of up to this many bytes, over gaps of up to the second number.
RANGE_BYTES, GAP_BYTES = 8 << 20, 64 << 10
#: Compressed records that one task reads in all, at most on average.
TASK_BYTES = 256 << 20
_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_INDEX = pa.schema([("page_id", pa.int64()), ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("url", pa.string()), ("digest", pa.string())])


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = [
        "WARC/1.0", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:x-page:{page_id}>", f"WARC-Date: {date}",
        f"WARC-Target-URI: {urllib.parse.quote(url or 'about:blank', safe=string.punctuation)}", f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:x-page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    block = http + payload if refers_to is None else http
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Writes a record per row of ``pages`` (``page_id``, ``url``, ``html``) and returns their index.

    The index (``page_id``, ``archive``, ``offset``, ``length``, ``url``,
    ``digest``) is stored beside the archives in ``folder``, which all
    executors share. Of pages with equal payloads of ``least_bytes`` or more,
    the one with the largest id is a response and the others are revisits that
    refer to it. A null page is an empty payload, a null address is written as
    ``about:blank``, and a row without id is always a response. Each task
    writes archives of its own names, and only those of tasks that finished
    are in the index, so a repeated task does no harm.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", F.sha1(payload.cast("binary")).alias("sha")).where(F.octet_length(payload) >= least_bytes)
    last = hashed.groupBy(F.col("sha").alias("__sha")).agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    again = hashed.join(last, F.col("sha") == F.col("__sha")).where("page_id < refers_to").select(F.col("page_id").alias("__id"), "__sha", "refers_to").distinct()
    again.write.parquet(f"{folder}/revisits")
    # Read back, the size of this table is known, and Spark sends it to the pages if it is small.
    revisits = spark.read.parquet(f"{folder}/revisits")
    planned = pages.select("page_id", "url", "html").join(revisits, (F.col("page_id") == F.col("__id")) & (F.sha1(payload.cast("binary")) == F.col("__sha")), "left")
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(f"{root}/archives")
        out, name, at = None, "", 0
        for batch in batches:
            rows = []
            for page_id, url, page, refers_to in zip(*(batch.column(i) for i in range(4))):
                if out is None or at >= ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{root}/archives/{name}", compression=None)
                body = (page.as_py() or "").encode()
                digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
                record = gzip.compress(_record(page_id.as_py(), url.as_py(), body, digest, refers_to.as_py(), date), 3, mtime=0)
                out.write(record)
                rows.append((page_id.as_py(), name, at, len(record), url.as_py(), digest))
                at += len(record)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, _INDEX.types)], schema=_INDEX)
        if out:
            out.close()

    index = planned.select("page_id", "url", "html", "refers_to").mapInArrow(write, "page_id bigint, archive string, offset bigint, length bigint, url string, digest string")
    index.write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def _parsed(record: bytes, payload: bool) -> dict:
    head, _, rest = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, body = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size, digest = int(re.search(rb"Content-Length: (\d+)", http)[1]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(body).digest()).decode() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    of = fields.get("WARC-Refers-To")
    return {
        "record_type": fields["WARC-Type"], "payload_bytes": size, "payload_digest": digest, "refers_to": int(of[12:-1]) if of else None,
        "html": body.decode() if payload and fields["WARC-Type"] == "response" else None,
    }


def read_records(index: DataFrame, folder: str, payload: bool = True) -> DataFrame:
    """The records that ``index`` (all or some rows of an archive index) names.

    Returns ``page_id``, ``url``, ``record_type``, ``payload_bytes``,
    ``payload_digest``, ``refers_to`` and ``html`` (null for revisits, or
    without ``payload``). Places are sorted, and neighbours are read as one
    range of bytes. A record that does not match its digest fails the job.
    """
    kinds = {"record_type": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "refers_to": pa.int64(), "html": pa.string()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            rows = batch.to_pylist()
            first = 0
            while first < len(rows):
                start, end, n = rows[first]["offset"], rows[first]["offset"] + rows[first]["length"], first + 1
                while n < len(rows) and rows[n]["archive"] == rows[first]["archive"] and rows[n]["offset"] - end <= GAP_BYTES and rows[n]["offset"] + rows[n]["length"] - start <= RANGE_BYTES:
                    end, n = rows[n]["offset"] + rows[n]["length"], n + 1
                with files.open_input_file(f"{root}/archives/{rows[first]['archive']}") as archive:
                    data = archive.read_at(end - start, start)
                found = [_parsed(data[r["offset"] - start :][: r["length"]], payload) for r in rows[first:n]]
                part = batch.slice(first, n - first)
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], *(pa.array([f[k] for f in found], t) for k, t in kinds.items())], ["page_id", "url", *kinds])
                first = n

    # The index is small beside what it points at, so the bytes to read decide how many tasks read them.
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(1, size // TASK_BYTES, min(size // RANGE_BYTES, int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    places = index.select("page_id", "url", "archive", "offset", "length").repartition(tasks, "archive", F.floor(F.col("offset") / RANGE_BYTES)).sortWithinPartitions("archive", "offset")
    return places.mapInArrow(read, "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint, html string")


def archive_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Writes all pages to web archives and returns what the archives hold of each page."""
    folder = new_run_dir(spark, "archives")
    index = write_archives(spark.read.parquet(f"{source}/pages.parquet"), folder)
    return read_records(index, folder, payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
