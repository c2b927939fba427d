"""WARC archives that are written with an index and read back by byte range.

Every page becomes one gzip member in an archive file of the shared folder.
The index lists each record's file, offset, length, URL and digest, so a reader
goes straight to the records it wants: wanted ranges are sorted, neighbouring
ones are joined into one read, and each read is cut into records again.

Pages with equal payloads are stored once: the one with the largest id is a
``response``, the others are ``revisit`` records that refer to it.  A NULL payload
counts as empty.  A page without an id is stored under no id; a page without a
URL has no target address.  Files of tasks that failed are not in the index.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import open_folder
from quarry.session import fresh_folder

# Bytes of one archive file, of one read, and of what a read may skip; and of a reading task.
FILE_BYTES = 1 << 30
READ_BYTES = 8 << 20
GAP_BYTES = 64 << 10
TASK_BYTES = 16 << 20
ID = "urn:page:"
INDEX = ("file string, offset bigint, length bigint, id bigint, url string, digest string")
RECORD = ("id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
          "payload_digest string, payload binary")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
           date: str) -> tuple[bytes, str]:
    """One WARC record and its payload digest; a revisit keeps the HTTP headers only."""
    revisit = refers_to is not None and refers_to != page_id
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
            + str(len(payload)).encode() + b"\r\n\r\n")
    block = http if revisit else http + payload
    sha = digest(payload)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <{ID}{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{sha}"]
    if url is not None:
        safe = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
        head.append(f"WARC-Target-URI: {safe}")
    if revisit:
        head += [f"WARC-Refers-To: <{ID}{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", sha


def parse(data: bytes) -> dict:
    """The fields of RECORD from one record; raises if the payload is damaged."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    sha = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and digest(payload) != sha:
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")

    def number(name: str) -> int | None:
        value = fields.get(name, "").strip("<>").removeprefix(ID)
        return int(value) if value else None

    size = int(http.decode().rpartition("Content-Length: ")[2])
    return {"id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"),
            "payload_bytes": size, "payload_digest": sha, "payload": None if revisit else payload}


def write_archives(pages: DataFrame, date: str, key: str = "page_id", url: str = "url",
                   payload: str = "html", min_revisit_bytes: int = 0) -> DataFrame:
    """Write one record per page; returns the saved index (columns INDEX).

    Equal payloads of at least ``min_revisit_bytes`` are stored once.
    """
    folder = fresh_folder(pages.sparkSession, "warc")
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).cast("bigint").alias("id"), F.col(url).alias("url"),
                        body.alias("payload"))
    rows = rows.withColumn("sha", F.sha1("payload"))
    stored = (rows.filter(F.octet_length("payload") >= min_revisit_bytes)
              .groupBy("sha").agg(F.max("id").alias("refers_to")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        store.create_dir(path, recursive=True)
        out, name, offset = None, "", 0
        for batch in batches:
            made = []
            for page_id, address, data, refers_to in zip(
                    *(batch.column(c).to_pylist() for c in ("id", "url", "payload", "refers_to"))):
                if out is None or offset >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                raw, sha = record(page_id, address, data, refers_to, date)
                member = gzip.compress(raw, 1, mtime=0)
                out.write(member)
                made.append((name, offset, len(member), page_id, address, sha))
                offset += len(member)
            columns = zip(*made) if made else [[]] * 6
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.record_batch([pa.array(list(c), k) for c, k in zip(columns, kinds)],
                                  names=["file", "offset", "length", "id", "url", "digest"])
        if out is not None:
            out.close()

    index = rows.join(stored, "sha", "left").drop("sha").mapInArrow(write, INDEX)
    index.withColumn("file", F.concat(F.lit(folder + "/"), "file")).write.parquet(folder + "/index")
    return pages.sparkSession.read.parquet(folder + "/index")


def read_records(selected: DataFrame) -> DataFrame:
    """The records (columns RECORD) of the index rows ``selected``."""
    total = selected.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    tasks = max(selected.sparkSession.sparkContext.defaultParallelism, total // TASK_BYTES)
    places = (selected.select("file", "offset", "length")
              .repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(),
                 pa.binary())
        names = [f.split()[0] for f in RECORD.split(", ")]

        def fetch(file: str, spans: list[tuple[int, int]]) -> pa.RecordBatch:
            store, path = open_folder(file)
            first = spans[0][0]
            with store.open_input_file(path) as source:
                data = source.read_at(spans[-1][0] + spans[-1][1] - first, first)
            found = [parse(gzip.decompress(data[a - first:a - first + n])) for a, n in spans]
            return pa.record_batch([pa.array([r[n] for r in found], k)
                                    for n, k in zip(names, kinds)], names=names)

        file, spans = None, []
        for batch in batches:
            for name, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                near = spans and (name == file and offset - sum(spans[-1]) <= GAP_BYTES
                                  and offset + length - spans[0][0] <= READ_BYTES)
                if spans and not near:
                    yield fetch(file, spans)
                    spans = []
                file = name
                spans.append((offset, length))
        if spans:
            yield fetch(file, spans)

    return places.mapInArrow(read, RECORD)
