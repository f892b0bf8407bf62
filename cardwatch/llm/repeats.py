"""Removal of passages that other documents hold too, by seed and extend.

Each window of ``length`` words has an anchor, the least hash of the short word runs in it,
so equal windows have equal anchors.  First the anchors that lie in several documents are
found.  Around those, matches are extended in both directions over every window that holds the
anchor; windows that follow each other make up the maximal repeats.

Texts are stored in blocks.  A block asks about each of its distinct hashes once and gets back
one bit, so a passage in a third of all documents sends no more than one row a block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.files import child, new_file, one_task_each
from cardwatch.llm.groups import in_groups
from cardwatch.llm.tokens import forget_encoders
from cardwatch.llm.words import words_of
from cardwatch.session import materialize, run_dir, ship_package, small_text_batches
from cardwatch.sources.tables import read_table

ANCHOR_WORDS = 5
#: Text bytes that a stored block holds, or one longer text; a task needs some 30 times as much memory.
BLOCK_BYTES = 6 << 20
#: Text bytes for which one task compares the hashes.
SLICE_BYTES = 24 << 20
#: Stands for a null id, the smallest.
NO_ID = -(1 << 63)


def _stored(docs: DataFrame, folder: str) -> DataFrame:
    """Write ``docs`` as blocks, Parquet files with whole texts; returns a row per block."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, waiting, n_bytes, at = TaskContext.get().partitionId(), [], 0, 0

        def block() -> pa.RecordBatch:
            path = child(folder, f"block-{part:06d}-{at:06d}.parquet")
            with new_file(path) as out:
                pq.write_table(pa.Table.from_batches(waiting), out, compression="zstd", use_dictionary=False)
            return pa.RecordBatch.from_pydict({"block": [(part << 32) + at], "path": [path], "n_bytes": [n_bytes]})

        for batch in batches:
            sizes = np.cumsum(pa.compute.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False))
            start = 0
            while start < batch.num_rows:
                done = int(sizes[start - 1]) if start else 0
                end = max(start + 1, int(np.searchsorted(sizes, done + BLOCK_BYTES - n_bytes, "right")))
                waiting.append(batch.slice(start, end - start))
                n_bytes += int(sizes[end - 1]) - done
                start = end
                if n_bytes >= BLOCK_BYTES or start < batch.num_rows:
                    yield block()
                    waiting, n_bytes, at = [], 0, at + 1
        if waiting:
            yield block()

    docs.mapInArrow(write, "block long, path string, n_bytes long").write.parquet(child(folder, "manifest"))
    return docs.sparkSession.read.parquet(child(folder, "manifest"))


class _Block:
    """A block's texts and the hash of each window of ``length`` words, with its anchor and document."""

    def __init__(self, path: str, length: int):
        forget_encoders()
        store, name = pafs.FileSystem.from_uri(path)
        self.table = pq.read_table(name, filesystem=store)
        ids = self.table["doc_id"].cast(pa.int64()).fill_null(NO_ID).to_numpy()
        windows, anchors, owners, self.spans = [], [], [], []
        at = 0
        for chunk in self.table["text"].chunks:
            for first, words in words_of(chunk):
                runs, short = words.runs(length), words.runs(ANCHOR_WORDS)
                least = short[: len(runs)].copy()
                for i in range(1, length - ANCHOR_WORDS + 1):
                    np.minimum(least, short[i : i + len(runs)], out=least)
                counts = np.maximum(0, np.diff(words.first) - length + 1)
                starts = np.repeat(words.first[:-1] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                windows.append(runs[starts])
                anchors.append(least[starts])
                owners.append(np.repeat(ids[at + first : at + first + len(counts)], counts))
                self.spans += zip(np.diff(words.first).tolist(), counts.tolist())
            at += len(chunk)
        join = lambda parts, kind: np.concatenate([np.empty(0, kind), *parts])
        self.windows, self.anchors, self.owners = join(windows, np.uint64), join(anchors, np.uint64), join(owners, np.int64)


def _bits(answers: list[dict], size: int) -> np.ndarray:
    """A block's answers, slice after slice, as one flag for each of its sorted hashes."""
    parts = [np.unpackbits(np.frombuffer(a["bits"], np.uint8), count=a["n"]) for a in sorted(answers or [], key=lambda a: a["slice"])]
    found = np.concatenate([np.empty(0, np.uint8), *parts]).astype(bool)
    if len(found) != size:
        raise RuntimeError(f"{len(found)} answers for {size} hashes")
    return found


def _ask(blocks: DataFrame, n_slices: int, hashes: Callable[[dict], tuple[np.ndarray, np.ndarray]], name: str) -> DataFrame:
    """For each block's sorted distinct hashes with their least ids: does another block have it with a smaller id (or at all, for equal ids)?

    Returns block and answers: an array of (slice, n, bits).
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            found, ids = hashes(row)
            edges = np.array([min((i << 64) // n_slices, (1 << 64) - 1) for i in range(n_slices)], np.uint64)
            cuts = [*np.searchsorted(found, edges).tolist(), len(found)]
            parts = [(i, a, b) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
            if parts:
                yield pa.RecordBatch.from_pydict({
                    "slice": pa.array([i for i, _, _ in parts], pa.int32()), "block": pa.array([row["block"]] * len(parts), pa.int64()),
                    "hashes": pa.array([found[a:b].tobytes() for _, a, b in parts], pa.binary()), "ids": pa.array([ids[a:b].tobytes() for _, a, b in parts], pa.binary()),
                })

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in in_groups(batches, ["slice"]):
            parts = [np.frombuffer(h, np.uint64) for h in rows["hashes"].to_pylist()]
            ids = np.concatenate([np.frombuffer(i, np.int64) for i in rows["ids"].to_pylist()] or [np.empty(0, np.int64)])
            found = np.concatenate(parts)
            if not len(ids):  # any other block counts
                order = np.argsort(found)
                same = found[order][1:] == found[order][:-1]
                flags = np.zeros(len(found), bool)
                flags[order[1:][same]] = flags[order[:-1][same]] = True
            else:
                order = np.lexsort((ids, found))
                new = np.append(True, found[order][1:] != found[order][:-1])
                least = ids[order][np.flatnonzero(new)][np.cumsum(new) - 1]
                flags = np.empty(len(found), bool)
                flags[order] = least < ids[order]
            ends = np.cumsum([len(p) for p in parts])
            yield pa.RecordBatch.from_pydict({
                "block": rows["block"].combine_chunks(), "slice": rows["slice"].combine_chunks(), "n": pa.array([len(p) for p in parts], pa.int32()),
                "bits": pa.array([np.packbits(flags[e - len(p) : e]).tobytes() for e, p in zip(ends, parts)], pa.binary()),
            })

    asked = blocks.mapInArrow(ask, "slice int, block long, hashes binary, ids binary")
    answered = asked.repartition(n_slices, "slice").sortWithinPartitions("slice").mapInArrow(answer, "block long, slice int, n int, bits binary")
    return materialize(blocks.sparkSession, answered.groupBy("block").agg(F.collect_list(F.struct("slice", "n", "bits")).alias(name)), f"repeats_{name}")


def remove_repeats(docs: DataFrame, length: int) -> DataFrame:
    """Cut every word that a window of ``length`` words covers which also starts in a document with a smaller doc_id.

    Returns the columns of ``docs`` (doc_id, text and any others) and ``n_words``, ``n_removed`` and ``kept``: the words left,
    joined by one space; columns of ``docs`` with these names are replaced.  Windows are judged on the input.
    A null text has no words; a null id is the smallest; rows with equal ids don't remove each other's words.
    """
    ship_package(docs.sparkSession)
    small_text_batches(docs.sparkSession)
    spark = docs.sparkSession
    docs = docs.drop("n_words", "n_removed", "kept")
    blocks = _stored(docs, run_dir(spark, "repeats"))
    n_blocks, n_bytes = blocks.agg(F.count("*"), F.coalesce(F.sum("n_bytes"), F.lit(0))).first()
    n_slices = n_bytes // SLICE_BYTES + 1

    def anchors(row: dict) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(_Block(row["path"], length).anchors), np.empty(0, np.int64)

    def extended(block: _Block, row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows around anchors that several documents may share: their places, distinct hashes and the least id of each."""
        found, where = np.unique(block.anchors, return_inverse=True)
        shared = _bits(row["seeds"], len(found))
        low, high = np.full(len(found), np.iinfo(np.int64).max), np.full(len(found), NO_ID)
        np.minimum.at(low, where, block.owners)
        np.maximum.at(high, where, block.owners)
        places = np.flatnonzero((shared | (low < high))[where])
        hashes, where = np.unique(block.windows[places], return_inverse=True)
        least = np.full(len(hashes), np.iinfo(np.int64).max)
        np.minimum.at(least, where, block.owners[places])
        return places, hashes, least

    def windows(row: dict) -> tuple[np.ndarray, np.ndarray]:
        return extended(_Block(row["path"], length), row)[1:]

    seeded = blocks.join(_ask(one_task_each(spark, blocks, n_blocks), n_slices, anchors, "seeds"), "block", "left")
    matched = seeded.join(_ask(one_task_each(spark, seeded, n_blocks), n_slices, windows, "matches"), "block", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            block = _Block(row["path"], length)
            places, hashes, least = extended(block, row)
            repeated = np.zeros(len(block.windows), bool)
            which = np.searchsorted(hashes, block.windows[places])
            repeated[places] = _bits(row["matches"], len(hashes))[which] | (least[which] < block.owners[places])
            kept, removed, at = [], [], 0
            for text, (n_words, n_windows) in zip(block.table["text"], block.spans):
                own, at = repeated[at : at + n_windows], at + n_windows
                words = (text.as_py() or "").encode().split()
                if own.any():
                    edges = np.zeros(n_words + 1, np.int64)
                    edges[:n_windows] += own
                    edges[length : length + n_windows] -= own
                    words = list(compress(words, np.cumsum(edges[:-1]) == 0))
                kept.append(b" ".join(words).decode())
                removed.append(n_words - len(words))
            out = block.table.append_column("n_words", pa.array([n for n, _ in block.spans], pa.int64()))
            out = out.append_column("n_removed", pa.array(removed, pa.int64())).append_column("kept", pa.array(kept, pa.string()))
            yield from out.to_batches(max_chunksize=2_000)

    types = docs.selectExpr("*", "0L AS n_words", "0L AS n_removed", "'' AS kept").schema
    return one_task_each(spark, matched, n_blocks).mapInArrow(cut, types)


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document without the passages of 13 words or more that earlier documents hold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs, length=13).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
