"""Document fingerprints from content-defined chunks.

A rolling gear hash over the last 32 bytes decides where chunks end, so an edit changes
the chunks around it and no others.  Boundaries are strict before the normal size and loose
after it, which keeps chunk sizes close together.  The fingerprint lists the distinct chunks'
digests with their lengths.  Its likeness to another is the share of its bytes in common chunks.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.session import ship_package
from cardwatch.sources.tables import read_table

LEAST, NORMAL, MOST = 16, 48, 256
STRICT, LOOSE = (1 << 32) // 128, (1 << 32) // 24
#: The gear: a fixed pseudorandom number for each byte.
GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], np.uint32)
_STEP = 1 << 20


def _ends(data: bytes) -> tuple[list[int], list[int]]:
    """Where a chunk may end, by the strict and by the loose rule."""
    strict, loose = [], []
    for at in range(0, len(data), _STEP):
        lead = min(at, 31)
        h = GEAR[np.frombuffer(data, np.uint8, min(_STEP, len(data) - at) + lead, at - lead)]
        for shift in (1, 2, 4, 8, 16):
            h[shift:] += h[:-shift] << np.uint32(shift)
        found = np.flatnonzero(h[lead:] < LOOSE)
        loose += (found + at + 1).tolist()
        strict += (found[h[lead:][found] < STRICT] + at + 1).tolist()
    return strict, loose


def chunks(data: bytes) -> Iterator[bytes]:
    """Cut ``data`` at content-defined boundaries."""
    strict, loose = _ends(data)
    start, i, j = 0, 0, 0
    while start < len(data):
        end = min(start + MOST, len(data))
        i = bisect_left(strict, start + LEAST, i)
        if i < len(strict) and strict[i] < start + NORMAL:
            end = strict[i]
        else:
            j = bisect_left(loose, start + NORMAL, j)
            if j < len(loose):
                end = min(end, loose[j])
        yield data[start:end]
        start = end


def digests(text: str) -> dict[str, int]:
    """The distinct chunks of a text: digest and length in bytes."""
    return {xxhash.xxh64_hexdigest(c)[:12]: len(c) for c in chunks(text.encode())}


def likeness(of: dict[str, int], to: dict[str, int]) -> float:
    """Share of the first fingerprint's bytes whose chunks the second has too; 1 for equal ones."""
    if of == to:
        return 1.0
    return sum(of[d] for d in of.keys() & to.keys()) / max(1, sum(of.values()))


def as_text(found: dict[str, int]) -> str:
    return " ".join(f"{d}:{n}" for d, n in sorted(found.items()))


def with_next(docs: DataFrame, n_parts: int) -> DataFrame:
    """``docs`` (doc_id, text) in runs of descending id, each closed by the document after it.

    Adds ``part`` and ``closing``: a part's rows lie in one partition, in order, and the last,
    with ``closing`` set, is the first document of the following part; after the last part comes
    the first again.  The texts are shuffled once.
    """
    spark, lowest = docs.sparkSession, -(1 << 63)
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest)).alias("key"), "doc_id", "text")
    shares = [i / n_parts for i in range(1, n_parts)]
    edges = np.array(sorted(set(keyed.agg(F.percentile_approx("key", shares or [0.5], 1_000)).first()[0] or [])), np.int64)

    @F.pandas_udf("long")
    def part_of(key: pd.Series) -> pd.Series:
        return pd.Series(-np.searchsorted(edges, key.to_numpy()))

    tops = dict(keyed.select("key", part_of("key").alias("part")).groupBy("part").agg(F.max("key")).collect())  # a row per part
    parts = sorted(tops)
    closing = [(tops[following], part) for part, following in zip(parts, parts[1:] + parts[:1])]
    closers = keyed.join(F.broadcast(spark.createDataFrame(closing, "key long, part long")), "key").withColumn("closing", F.lit(True))
    rows = keyed.withColumn("part", part_of("key")).withColumn("closing", F.lit(False)).unionByName(closers)
    return rows.repartition(n_parts, "part").sortWithinPartitions("part", "closing", F.desc("key"), F.length("text"))


def compare_with_edits(docs: DataFrame, n_parts: int) -> DataFrame:
    """Fingerprint each text, the text with its last third replaced from the next document, and compare.

    The next document is the one with the next smaller id (after the last: the first).  A null
    text is empty; a null id comes last; rows with equal ids follow each other by length.  Other
    columns are not read.  An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    names = [c.split()[0] for c in schema.split(", ")]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, rows = None, []
        for batch in batches:
            for doc_id, text, closing, part in zip(*(batch[c] for c in ("doc_id", "text", "closing", "part"))):
                text, part = text.as_py() or "", part.as_py()
                marks = digests(text)
                if last and last[3] == part:
                    before_id, before, old = last[:3]
                    third = len(before) // 3
                    edited = before[: len(before) - third] + text[:third]
                    new = digests(edited)
                    rows.append((before_id, len(before), hashlib.sha256(edited.encode()).hexdigest(), as_text(old), as_text(new), likeness(old, new), likeness(old, marks)))
                last = None if closing.as_py() else (doc_id.as_py(), text, marks, part)
                if len(rows) >= 2_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                    rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return with_next(docs, n_parts).mapInArrow(compare, schema)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with likenesses."""
    n_parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return compare_with_edits(read_table(spark, data_dir, "documents"), n_parts)
