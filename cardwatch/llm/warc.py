"""Sharded WARC archives of web pages, written and read back by tasks.

Pages are range-sorted by id, so each shard holds a run of ids.  Shards roll over to a
new file at a compressed size.  Headers, record ids and digests follow from the pages
alone, so a repeated task writes the same bytes.  The manifest lists the finished files.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.files import child, new_file, one_task_each, read_stream
from cardwatch.session import run_dir, ship_package
from cardwatch.sources.tables import read_table

MANIFEST = "path string, n_records long, n_bytes long"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}:{digest}')}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A gzip member with one record; a revisit leaves out the payload."""
    digest = _digest(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    uri = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "") or f"urn:page:{page_id}"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date, "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Block-Digest": f"sha1:{_digest(block)}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }
    if page_id is not None:
        fields["Page-ID"] = page_id
    if refers_to is not None:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(refers_to, digest), "Refers-To-Page-ID": refers_to,
        }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 5, mtime=0)


def write_warc(pages: DataFrame, folder: str, date: str, file_bytes: int = 256 << 20, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files below ``folder``; returns the manifest.

    Of pages with equal payloads of at least ``least_bytes``, the one with the largest id is a
    response record and the others revisit it.  A null html is an empty payload, a null url
    is replaced by a name made from the id, a null id always gives a response.  Rows that repeat
    the largest id are responses too.  Other columns are not read; an empty table gives no file.
    """
    ship_package(pages.sparkSession)
    html = F.coalesce("html", F.lit(""))
    hashed = pages.select(F.col("page_id").cast("long"), F.sha1(html).alias("sha"), F.octet_length(html).alias("n")).where(F.col("n") >= least_bytes)
    copied = hashed.groupBy("sha").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    revisits = hashed.join(copied, "sha").where("page_id < refers_to").select("page_id", "sha", "refers_to").distinct()
    # A revisit's note sorts before its page, so one shuffle of the pages brings both together.
    rows = pages.select(F.col("page_id").cast("long"), "url", html.alias("html")).unionByName(revisits, allowMissingColumns=True)
    rows = rows.repartitionByRange("page_id").sortWithinPartitions("page_id", F.col("refers_to").asc_nulls_last(), "url", F.length("html"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, notes, at = TaskContext.get().partitionId(), {}, None

        def records() -> Iterator[bytes]:
            nonlocal notes, at
            for batch in batches:
                for page_id, url, text, sha, refers_to in zip(*(batch[c] for c in ("page_id", "url", "html", "sha", "refers_to"))):
                    page_id = page_id.as_py()
                    if page_id != at:
                        notes, at = {}, page_id
                    if refers_to.is_valid:
                        notes[sha.as_py()] = refers_to.as_py()
                        continue
                    payload = text.as_py().encode()
                    revisited = notes.get(hashlib.sha1(payload).hexdigest()) if notes else None
                    yield record(page_id, url.as_py(), payload, revisited, date)

        more, roll = records(), 0
        following = next(more, None)
        while following is not None:
            path, n_records, n_bytes = child(folder, f"pages-{shard:06d}-{roll:04d}.warc.gz"), 0, 0
            with new_file(path) as out:
                while following is not None and (not n_records or n_bytes + len(following) <= file_bytes):
                    out.write(following)
                    n_records, n_bytes = n_records + 1, n_bytes + len(following)
                    following = next(more, None)
            roll += 1
            yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [n_records], "n_bytes": [n_bytes]})

    rows.mapInArrow(write, MANIFEST).write.parquet(child(folder, "manifest"))
    return pages.sparkSession.read.schema(MANIFEST).parquet(child(folder, "manifest"))


def parsed(source) -> Iterator[tuple[dict, bytes]]:
    """The records of an unpacked archive: fields, and the block."""
    while (line := source.readline()).strip():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        fields = {}
        while line := source.readline().strip():
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = source.read(int(fields["Content-Length"]))
        source.read(4)
        yield fields, block


def read_warc(manifest: DataFrame) -> DataFrame:
    """One row per record.  Length and digest are those of the stored payload, or those a revisit states."""
    ship_package(manifest.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in RECORDS.split(", ")]
        number = lambda text: None if text is None else int(text)
        for path in (p for b in batches for p in b["path"].to_pylist()):
            rows = []
            with read_stream(path) as raw, gzip.GzipFile(fileobj=raw) as source:
                for fields, block in parsed(source):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size, digest = len(payload), _digest(payload)
                    if fields["WARC-Type"] == "revisit":
                        size, digest = int(re.search(rb"Content-Length: (\d+)", http)[1]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    rows.append((number(fields.get("Page-ID")), size, digest, fields["WARC-Type"], number(fields.get("Refers-To-Page-ID"))))
            types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return one_task_each(manifest.sparkSession, manifest, manifest.count()).mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list the records that the archives hold."""
    folder = run_dir(spark, "warc")
    return read_warc(write_warc(read_table(spark, data_dir, "pages"), folder, date="2024-01-01T00:00:00Z"))
