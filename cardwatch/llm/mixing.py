"""Mixing sources to target weights, in fixed-length blocks of words.

Each source's documents are laid end to end and cut into blocks.  Every output shard
draws how many of its slots each source fills.  A source's slots, numbered over all
shards, go through a pseudorandom permutation of its block numbers, a new one each time
its blocks are used up.  A join by block number then finds the words of each slot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.session import materialize, ship_package, small_text_batches
from cardwatch.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
MOST_REPEATS = 3
SHARD_SLOTS = 4096
#: Rows of a source that one task numbers.
SLICE_ROWS = 200_000
#: Shards whose slots one task fills.
TASK_SHARDS = 32


def targets(sizes: dict, weights: dict, repeats: int = MOST_REPEATS) -> dict:
    """Share the sum of ``sizes`` by weight; none gets over ``repeats`` times its size, others share the excess."""
    left, open_, found = float(sum(sizes.values())), dict(weights), {}
    while open_:
        unit = left / sum(open_.values())
        full = [s for s, w in open_.items() if w * unit > repeats * sizes[s]]
        if not full:
            return found | {s: w * unit for s, w in open_.items()}
        for s in full:
            found[s] = float(repeats * sizes[s])
            left -= found[s]
            del open_[s]
    return found


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """Where a keyed permutation of 0 .. n-1 sends each index: a Feistel network, walked until inside."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for turn in range(4):
            mixed = (right + np.uint64((key * 4 + turn) * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(31)) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def _draw(expected: np.ndarray, n_slots: int, seed: int):
    """Slots of each source in each shard: whole expected slots as they are, the rest by a multinomial draw."""

    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in (s for f in frames for s in f["id"]):
            size = min(SHARD_SLOTS, n_slots - shard * SHARD_SLOTS)
            mean = expected * (size / expected.sum())
            counts = np.floor(mean + 1e-9).astype(np.int64)
            if rest := size - counts.sum():
                part = np.maximum(mean - counts, 0)
                counts += np.random.default_rng([seed, int(shard)]).multinomial(rest, part / part.sum())
            yield pd.DataFrame({"shard": shard, "source_no": np.arange(len(counts)), "n": counts, "first": np.cumsum(counts) - counts, "shard_size": size})

    return draw


def _slots(n_blocks: np.ndarray, seed: int):
    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for f in frames for r in f.itertuples()):
            if not row.n:
                continue
            blocks, number = int(n_blocks[row.source_no]), row.base + np.arange(row.n)
            turn, block = number // blocks, np.empty(row.n, np.int64)
            for t in np.unique(turn):
                block[turn == t] = permuted(number[turn == t] % blocks, blocks, seed + 1_000_003 * row.source_no + int(t))
            slot = permuted(row.first + np.arange(row.n), int(row.shard_size), seed + int(row.shard))
            yield pd.DataFrame({"shard": row.shard, "slot": slot, "source_no": row.source_no, "block": block, "turn": turn})

    return fill


def mix(docs: DataFrame, weights: dict, block_words: int = 64, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Mix ``docs`` (doc_id, source, text) so that sources fill the output by ``weights``.

    Returns two tables.  ``documents``: row, doc_id, size (words), source_size and target (of
    its source).  ``passages``: shard, slot, turn, row, first_word, n_words; ``turn`` counts how often
    the source was used up before.  A null or empty text has no words and is never taken; a null
    source is a source; repeated rows count each.  ``weights`` must name every source.  The two
    small lists by source are held by the driver.  The same table gives the same mix.
    """
    ship_package(docs.sparkSession)
    small_text_batches(docs.sparkSession)
    spark = docs.sparkSession
    sizes = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sized = materialize(spark, sizes, "mixing_sizes")
    by_source = dict(sized.groupBy("source").agg(F.sum("size")).collect())
    names = sorted(by_source, key=lambda s: (s is None, s or ""))
    target = targets(by_source, {s: weights[s] for s in names})
    n_blocks = np.array([max(1, -(-by_source[s] // block_words)) for s in names])
    expected = np.array([target[s] * n / max(1, by_source[s]) for s, n in zip(names, n_blocks)])
    n_slots = round(expected.sum())

    listed = [(i, s, by_source[s], target[s]) for i, s in enumerate(names)]
    sources = spark.createDataFrame(listed, "source_no long, name string, source_size long, target double")
    n_slices = sized.count() // SLICE_ROWS + 1
    in_slice = Window.partitionBy("source_no", "slice")
    laid = (
        sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name")))
        .withColumn("slice", F.pmod(F.xxhash64("doc_id", "size"), F.lit(n_slices)))
        .withColumn("at", F.sum("size").over(in_slice.orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .withColumn("row", F.monotonically_increasing_id())
    )
    laid = materialize(spark, laid.drop("name", "source"), "mixing_lines")
    slices = laid.groupBy("source_no", "slice").agg(F.sum("size").alias("n"))
    slices = slices.select("source_no", "slice", (F.sum("n").over(Window.partitionBy("source_no").orderBy("slice")) - F.col("n")).alias("base"))

    start, end, block = F.col("start"), F.col("start") + F.col("size"), F.col("block")
    segments = (
        laid.where("size > 0").join(slices, ["source_no", "slice"]).withColumn("start", F.col("at") + F.col("base"))
        .withColumn("block", F.explode(F.sequence(F.floor(start / block_words), F.floor((end - 1) / block_words))))
        .withColumn("first", F.greatest(start, block * block_words))
        .select("source_no", "block", "row", (F.col("first") - start).alias("first_word"), (F.least(end, (block + 1) * block_words) - F.col("first")).alias("n_words"))
    )
    shards = spark.range(-(-n_slots // SHARD_SLOTS))
    drawn = shards.mapInPandas(_draw(expected, n_slots, seed), "shard long, source_no long, n long, first long, shard_size long")
    drawn = drawn.withColumn("base", F.sum("n").over(Window.partitionBy("source_no").orderBy("shard")) - F.col("n"))
    drawn = drawn.repartition(-(-n_slots // (SHARD_SLOTS * TASK_SHARDS)) or 1, "shard")
    slots = drawn.mapInPandas(_slots(n_blocks, seed), "shard long, slot long, source_no long, block long, turn long")
    # Spark sizes the slots by the few rows they are made from, and would send all of them to every executor.
    passages = slots.where(F.col("turn") < MOST_REPEATS).hint("merge").join(segments, ["source_no", "block"])
    return laid.select("row", "doc_id", "size", "source_size", "target"), passages.drop("source_no", "block")


def cycled_weights(docs: DataFrame) -> dict:
    """Weights 1, 2, 3, repeating, for the sources by code point, null last."""
    names = [r["source"] for r in docs.select("source").distinct().collect()]
    return {s: i % 3 + 1 for i, s in enumerate(sorted(names, key=lambda s: (s is None, s or "")))}


def mixed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from each document, next to its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    documents, passages = mix(docs, cycled_weights(docs))
    taken = passages.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return documents.join(taken, "row", "left").fillna(0, ["taken"]).drop("row")


def mixed_documents(docs: DataFrame, weights: dict) -> DataFrame:
    """``docs`` as the mix takes them: a row for each turn in which words of a document are taken.

    Its text is what that turn takes of it, the whole text as a rule.  ``doc_id`` must be
    unique; a document of which nothing is taken has no row.
    """
    documents, passages = mix(docs, weights)
    turns = (
        passages.groupBy("row", "turn")
        .agg(F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias("parts"), F.sum("n_words").alias("n"))
        .join(documents.select("row", "doc_id", "size"), "row")
        .select("doc_id", F.struct("parts", (F.col("n") == F.col("size")).alias("whole")).alias("_taken"))
    )
    words = F.when(~F.col("_taken.whole"), F.regexp_extract_all("text", F.lit(rf"({WORD}[\x20\x09-\x0D]*)"), F.lit(1)))
    cut = F.transform("_taken.parts", lambda p: F.slice("_words", p["first_word"].cast("int") + 1, p["n_words"].cast("int")))
    text = F.when(F.col("_taken.whole"), F.col("text")).otherwise(F.array_join(F.flatten(cut), ""))
    out = docs.join(turns, "doc_id").withColumn("_words", words).withColumn("text", text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)
