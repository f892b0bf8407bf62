"""Harmonic packing of documents into fixed-length token sequences.

A piece of ``length`` tokens belongs to class k = capacity // length, and a sequence of
class k takes exactly k pieces.  Which sequence a piece lies in follows from its number
within the class, so all workers fill sequences independently.  Documents are cut so that
each piece nearly fills a k-th part of a sequence.  The fewer than k pieces that each
class has over, a number that the capacity bounds, are packed together by one task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.tokens import default_tokenizer, encoder
from cardwatch.session import materialize, ship_package, small_text_batches
from cardwatch.sources.tables import read_table

#: At most this part of a full sequence of any class stays empty.
MOST_PADDING = 1 / 32


def cut_lengths(n_tokens: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces, in order: k pieces of each length nearly fill a sequence."""
    lengths = [capacity] * (n_tokens // capacity)
    rest = n_tokens % capacity
    while rest:
        k = capacity // rest
        length = rest if capacity - k * rest <= MOST_PADDING * capacity else capacity // (k + 1)
        lengths.append(length)
        rest -= length
    return lengths


def _pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = encoder(tokenizer), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids, start = encode(text.as_py()) + end, 0
                for length in cut_lengths(len(ids) // 4, capacity):
                    k = capacity // length
                    rows.append((doc_id, start, length, len(ids) // 4, ids[4 * start : 4 * (start + length)], part, k, seen[k]))
                    seen[k] += 1
                    start += length
                if len(rows) >= 5_000:
                    yield _batch(rows)
                    rows = []
            if rows:
                yield _batch(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _SCHEMA)


_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, part int, k int, nth long"
_TYPES = [pa.int64()] * 4 + [pa.binary(), pa.int32(), pa.int32(), pa.int64()]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in _SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], names=names)


def _first_fit(capacity: int):
    """Packs the pieces left over, largest first, each into the fullest sequence that has room."""

    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left = pd.concat([*frames, pd.DataFrame()])
        if left.empty:
            return
        left = left.sort_values(["length", "part", "nth"], ascending=[False, True, True])
        room: dict[int, list[int]] = {}
        sequences, offsets, made = [], [], 0
        for length in left["length"]:
            free = min((r for r in room if r >= length), default=None)
            if free is None:
                free, at, made = capacity, made, made + 1
            else:
                at = room[free].pop()
                if not room[free]:
                    del room[free]
            sequences.append(at)
            offsets.append(capacity - free)
            if free > length:
                room.setdefault(free - length, []).append(at)
        yield left.assign(sequence_id=np.array(sequences) + left["full"].to_numpy(), offset=offsets).drop(columns=["full", "length"])

    return fit


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    Returns a row per piece: doc_id, start, length, doc_tokens, ids (little-endian
    unsigned 32-bit), ids_crc32, sequence_id and offset.  A null or empty text is a document
    of ``end_id`` alone.  Repeated rows and null ids are packed like any others; other
    columns are not read; an empty table gives no pieces.
    """
    ship_package(docs.sparkSession)
    small_text_batches(docs.sparkSession)
    spark = docs.sparkSession
    cut = _pieces(docs, tokenizer, end_id, capacity).withColumn("ids_crc32", F.crc32("ids"))
    pieces = materialize(spark, cut, "packing_pieces")
    # A piece's number within its class: the class's pieces in earlier parts, then those before it in its own.
    in_class = Window.partitionBy("k")
    parts = (
        pieces.groupBy("part", "k").agg(F.count("*").alias("n"))
        .withColumn("base", F.sum("n").over(in_class.orderBy("part")) - F.col("n"))
        .withColumn("total", F.sum("n").over(in_class))
    )
    sequences = F.floor(F.col("total") / F.col("k"))
    classes = parts.select("k", "total").distinct().withColumn("n_full", sequences)  # at most `capacity` rows
    classes = classes.select(
        "k", "n_full", (F.sum("n_full").over(Window.orderBy("k")) - F.col("n_full")).alias("first"),
        F.sum("n_full").over(Window.partitionBy(F.lit(0))).alias("full"),
    )
    # Places are found for the pieces' lengths alone; the ids join them last, if anyone asks for them.
    key = ["part", "k", "nth"]
    placed = (
        pieces.select(*key, "length").join(parts.join(F.broadcast(classes), "k").drop("n", "total"), ["part", "k"])
        .withColumn("in_class", F.col("nth") + F.col("base"))
        .withColumn("bin", F.floor(F.col("in_class") / F.col("k")))
    )
    before = Window.partitionBy("sequence_id").orderBy("in_class").rowsBetween(Window.unboundedPreceding, -1)
    whole = (
        placed.where("bin < n_full").withColumn("sequence_id", F.col("first") + F.col("bin"))
        .select(*key, "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))
    )
    left = placed.where("bin >= n_full").select(*key, "length", "full").repartition(1)
    left = left.mapInPandas(_first_fit(capacity), "part int, k int, nth long, sequence_id long, offset long")
    return pieces.join(whole.unionByName(left), key).drop(*key)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2,048 tokens, id 1 after each document."""
    return pack(read_table(spark, data_dir, "documents"), default_tokenizer(), end_id=1).drop("ids")
