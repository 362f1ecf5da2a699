"""Write pages to WARC files with an index, and read selected records back by byte range.

The index is written first-class: one row per record with its file, offset, length, URL and
digest. A reader sorts the rows it wants by place and joins neighbouring ranges, so it
reads each stretch of a file once and nothing else.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourlens.llm.storage import stored

# Payloads below this size are always stored, never referred to.
LEAST_SHARED = 100
# Ranges that are this close are read together, up to the second size.
GAP, READ = 64 << 10, 8 << 20

INDEX = ("page_id long, url string, file string, offset long, length long, payload_digest string, "
         "record_type string, refers_to long")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", path))


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None) -> bytes:
    """One WARC/1.1 record as a gzip member. A revisit has the headers of its page, not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:x-page:{'' if page_id is None else page_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
            "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha256:{digest}"]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="!#$%&'()*+,/:;=?@[]~"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:x-page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head.append(f"Content-Length: {len(body)}")
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 1, mtime=0)


def parse(member: bytes) -> dict:
    """Fields of a record, with the digest of the payload that is really there."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(found) if (found := fields.get(name, "<urn:x-page:>")[12:-1]) else None
    whole = fields["WARC-Type"] == "response"
    return {"page_id": page("WARC-Record-ID"), "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload_digest": hashlib.sha256(payload).hexdigest() if whole else fields["WARC-Payload-Digest"][7:],
            "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"), "html": payload if whole else None}


def _write(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, at = _open(folder)
        files.create_dir(at, recursive=True)
        # A name of its own for each attempt: the index names only files of finished tasks.
        name, out, offset = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                out = out or files.open_output_stream(f"{at}/{name}", compression=None)
                data = record(r["page_id"], r["url"], r["payload"], r["digest"], r["size"], r["refers_to"])
                out.write(data)
                rows.append({"page_id": r["page_id"], "url": r["url"], "file": name, "offset": offset, "length": len(data),
                             "payload_digest": r["digest"], "record_type": "response" if r["refers_to"] is None else "revisit",
                             "refers_to": r["refers_to"]})
                offset += len(data)
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                    (n, pa.int64() if t == "long" else pa.string()) for n, t in (c.split() for c in INDEX.split(", "))]))
        if out:
            out.close()
    return run


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each row of ``page_id, url, html`` below ``folder``; return the stored index.

    Of pages with equal payloads of at least ``LEAST_SHARED`` bytes, the one with the least
    page_id is stored, and the others are revisits that refer to it. A null html is an empty
    payload. Rows that repeat the least page_id are stored each.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"),
                        F.sha2(payload, 256).alias("digest"), F.octet_length(payload).cast("long").alias("size"))
    shared = (rows.where(F.col("size") >= LEAST_SHARED).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    marked = rows.join(shared, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))).drop("first")
    return stored(marked.mapInArrow(_write(folder), INDEX), "archive-index")


def _read(folder: str, payload: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, at = _open(folder)
        kinds = [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                 ("record_type", pa.string()), ("refers_to", pa.int64())] + [("html", pa.binary())] * payload

        def stretch(rows: list[dict]) -> pa.RecordBatch:
            begin, end = rows[0]["offset"], max(r["offset"] + r["length"] for r in rows)
            with files.open_input_file(f"{at}/{rows[0]['file']}") as f:
                data = f.read_at(end - begin, begin)
            found = [parse(data[r["offset"] - begin:][:r["length"]]) for r in rows]
            return pa.RecordBatch.from_pylist(found, schema=pa.schema(kinds))

        held: list[dict] = []
        for batch in batches:
            for r in batch.to_pylist():
                if held and (r["file"] != held[0]["file"] or r["offset"] > held[-1]["offset"] + held[-1]["length"] + GAP
                             or r["offset"] + r["length"] > held[0]["offset"] + READ):
                    yield stretch(held)
                    held = []
                held.append(r)
        if held:
            yield stretch(held)
    return run


def read_records(index: DataFrame, folder: str, payload: bool = True) -> DataFrame:
    """The records that rows of an archive's index name.

    Columns: ``page_id, payload_bytes, payload_digest, record_type, refers_to`` and, with
    ``payload``, ``html`` as bytes (null for a revisit). Size and digest are those of the full
    payload: computed from a stored one, taken from the headers of a revisit.
    """
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return (index.select("file", "offset", "length").repartitionByRange("file", "offset")
            .sortWithinPartitions("file", "offset")
            .mapInArrow(_read(folder, payload), schema + ", html binary" * payload))
