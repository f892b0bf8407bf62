"""Flat token-id files with 64-bit document offsets.

A shard is three files: ``.ids`` (unsigned 16-bit ids, or 32-bit for a vocabulary
over 65,536), ``.offsets`` (n + 1 unsigned 64-bit positions) and ``.docs`` (signed
64-bit document ids), all little-endian.  Shards follow each other in ascending
document id; a shard's first position in the whole corpus is the sum of the ids in
the shards before it, taken over the manifest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.files import child, mapped, new_file, one_task_each
from cardwatch.llm.tokens import default_tokenizer, encoder
from cardwatch.session import run_dir, ship_package
from cardwatch.sources.tables import read_table

#: Stands for a null document id in the files.
NO_ID = -(1 << 63)
MANIFEST = "shard long, stem string, dtype string, n_docs long, n_tokens long"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write ``docs`` (doc_id, text) as shards below ``folder``; returns the manifest.

    A null text is empty, so the document holds only ``end_id``.  Rows with the same
    id follow each other in any order; a null id comes first.  Other columns are not
    read.  An empty table gives an empty manifest.
    """
    ship_package(docs.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        if (first := next(batches, None)) is None:
            return
        encode, shard = encoder(tokenizer), TaskContext.get().partitionId()
        end, stem = np.array([end_id], "<u4").tobytes(), child(folder, f"shard-{shard:06d}")
        lengths, ids = [0], []
        with new_file(f"{stem}.ids") as out:
            while first is not None:
                ids.append(first["doc_id"].fill_null(NO_ID).to_numpy())
                for text in first["text"]:
                    found = np.frombuffer(encode(text.as_py()) + end, "<u4")
                    out.write(found.astype(encode.dtype).tobytes())
                    lengths.append(len(found))
                first = next(batches, None)
        offsets = np.cumsum(lengths, dtype="<u8")
        with new_file(f"{stem}.offsets") as out:
            out.write(offsets.tobytes())
        with new_file(f"{stem}.docs") as out:
            out.write(np.concatenate(ids).astype("<i8").tobytes())
        yield pa.RecordBatch.from_pydict(
            {"shard": [shard], "stem": [stem], "dtype": [encode.dtype], "n_docs": [len(offsets) - 1], "n_tokens": [int(offsets[-1])]}
        )

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, MANIFEST).write.parquet(child(folder, "manifest"))
    return docs.sparkSession.read.schema(MANIFEST).parquet(child(folder, "manifest"))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """One row per stored document: doc_id, start, n_tokens, and the ids' CRC-32 as 32-bit integers."""
    ship_package(manifest.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for b in batches for row in b.to_pylist()):
            ids, offsets = mapped(f"{shard['stem']}.ids", shard["dtype"]), mapped(f"{shard['stem']}.offsets", "<u8").astype("i8")
            docs = mapped(f"{shard['stem']}.docs", "<i8")
            for at in range(0, len(docs), 10_000):
                part = offsets[at : at + 10_001]
                crc = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(part[:-1], part[1:])]
                doc_ids = np.array(docs[at : at + 10_000])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(doc_ids, mask=doc_ids == NO_ID), "start": part[:-1] + shard["base"],
                    "n_tokens": np.diff(part), "ids_crc32": pa.array(crc, pa.int64()),
                })

    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    based = manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    return one_task_each(manifest.sparkSession, based, manifest.count()).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, id 0 after each, and list what the files hold."""
    folder = run_dir(spark, "token_files")
    docs = read_table(spark, data_dir, "documents")
    return read_token_files(write_token_files(docs, folder, default_tokenizer(), end_id=0))
