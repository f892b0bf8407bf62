"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

Rotations learned on a sample turn vectors into balanced binary codes.  The codes are cut into
substrings, one for each hash table.  Vectors that agree in a substring are compared by the Hamming distance of
their codes, and only those with a close partner are fetched and compared by cosine.  Equal vectors count as one
with a multiplicity.  No pairs are stored: a table's bucket gives each vector's number of partners, those
already met in an earlier table left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.components import Groups, components
from cardwatch.llm.groups import in_groups
from cardwatch.session import materialize, ship_package
from cardwatch.sources.tables import read_table

#: Vectors in the sample that rotations are learned on, and their numbers (vectors times dimensions); at most so many.
SAMPLE_VECTORS, SAMPLE_NUMBERS = 20_000, 1_000_000
#: Vector lengths whose rotations are learned, the most common ones; others get random rotations.
LEARNED_LENGTHS = 8
#: Bits of a substring, and of the part of a code that is compared by Hamming distance.
KEY_BITS, CODE_BITS = 16, 128
#: Members of a bucket that are compared at once; larger buckets are dealt out in pairs of such blocks.
BLOCK = 5_000
#: Rows whose codes a task compares in one step.
STEP_ROWS = 200_000


def learned_rotation(sample: np.ndarray, seed: int, turns: int = 15) -> np.ndarray:
    """A rotation that brings the sample's unit vectors close to the corners of a cube; a random one for no turns."""
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(sample.shape[1],) * 2))[0]
    for _ in range(turns):
        left, _, right = np.linalg.svd(np.sign(sample @ rotation).T @ sample)
        rotation = (left @ right).T
    return rotation


def _rotations(sample: np.ndarray, n_bits: int, turns: int = 15) -> np.ndarray:
    return np.hstack([learned_rotation(sample, seed, turns) for seed in range(math.ceil(n_bits / sample.shape[1]))])[:, :n_bits]


def search_shape(similarity: float) -> tuple[int, int]:
    """Number of tables, so that 95 % of pairs at the very threshold share a bucket, and the largest Hamming distance of such pairs."""
    differ = math.acos(similarity) / math.pi
    n_tables = max(CODE_BITS // KEY_BITS, math.ceil(3 / (1 - differ) ** KEY_BITS))
    return n_tables, math.ceil(CODE_BITS * differ + 3.5 * math.sqrt(CODE_BITS * differ * (1 - differ)))


def _unit(vectors: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    flat = pa.chunked_array([vectors]) if isinstance(vectors, pa.Array) else vectors
    found = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in flat.chunks]).astype(float).reshape(-1, size)
    found /= np.abs(found).max(axis=1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows in steps that end where a cell ends."""
    waiting: list[pa.Table] = []
    for batch in batches:
        waiting.append(pa.Table.from_batches([batch]))
        if sum(map(len, waiting)) >= STEP_ROWS:
            rows = pa.concat_tables(waiting).combine_chunks()
            cells = np.stack([rows[c].to_numpy() for c in ("bucket", "i", "j")])
            changes = np.flatnonzero((cells[:, 1:] != cells[:, :-1]).any(axis=0))
            end = int(changes[-1]) + 1 if len(changes) else 0
            if end:
                yield rows.slice(0, end)
            waiting = [rows.slice(end)]
    if waiting:
        yield pa.concat_tables(waiting).combine_chunks()


def _with_close_codes(rows: pa.Table, distance: int) -> np.ndarray:
    """Which rows have a partner in their cell at most ``distance`` bits away."""
    bucket, i, j, own = (rows[c].to_numpy() for c in ("bucket", "i", "j", "own"))
    high, low = (rows[c].to_numpy().view(np.uint64) for c in ("high", "low"))
    close, at, step = np.zeros(len(rows), bool), np.arange(len(rows)), 0
    while len(at):
        step += 1
        at = at[at + step < len(rows)]
        other = at + step
        at = at[(bucket[at] == bucket[other]) & (i[at] == i[other]) & (j[at] == j[other])]
        other = at + step
        near = np.bitwise_count(high[at] ^ high[other]).astype(int) + np.bitwise_count(low[at] ^ low[other]) <= distance
        near &= (i[at] == j[at]) | (own[at] != own[other])  # pairs inside a block belong to the block's own cell
        close[at[near]] = close[other[near]] = True
    return close


def near_vectors(vectors: DataFrame, similarity: float) -> DataFrame:
    """Link ``vectors`` (vec_id, embedding) with a cosine of at least ``similarity``.

    Returns vec_id, n_links (vectors linked directly), component_id (smallest vec_id reachable) and
    kept (whether that is the vector itself).  Vectors that are null, zero, or hold null or non-finite numbers link
    with nothing, and those of different lengths not with each other.  Rows that repeat an id are rows of their own.
    Other columns are not read.
    """
    ship_package(vectors.sparkSession)
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
    sound = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = rows.withColumn("v", F.when(sound, F.col("v")))
    distinct = materialize(spark, rows.where("v is not null").groupBy("v").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")

    n_tables, distance = search_shape(similarity)
    learned = {}
    for size, n in distinct.groupBy(F.size("v")).count().orderBy(F.desc("count")).limit(LEARNED_LENGTHS).collect():
        share = min(1.0, SAMPLE_VECTORS / n, SAMPLE_NUMBERS / (size * n))
        drawn = distinct.where((F.size("v") == size) & (F.pmod(F.xxhash64("node"), F.lit(1 << 20)) < F.lit(math.ceil(share * (1 << 20)))))
        sample = drawn.select("v").toArrow()["v"]
        learned[size] = _rotations(_unit(sample, size), n_tables * KEY_BITS) if len(sample) else None
    weights = 1 << np.arange(KEY_BITS, dtype=np.int64)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = dict(learned)
        for batch in (b.slice(i, 2_000) for b in batches for i in range(0, b.num_rows, 2_000)):
            lengths = pc.list_value_length(batch["v"])
            for size in pc.unique(lengths).to_pylist():
                part = batch.filter(pc.equal(lengths, size))
                if known.get(size) is None:
                    known[size] = _rotations(np.empty((0, size)), n_tables * KEY_BITS, turns=0)
                bits = _unit(part["v"], size) @ known[size] > 0
                keys = bits.reshape(len(bits), n_tables, KEY_BITS) @ weights
                code = np.packbits(bits[:, :CODE_BITS], axis=1).view(np.int64)
                buckets = keys + (np.arange(n_tables) << KEY_BITS) + (size << 32)
                yield pa.RecordBatch.from_pydict({
                    **{c: part[c] for c in ("node", "copies", "v")}, "high": code[:, 0].copy(), "low": code[:, 1].copy(),
                    "buckets": pa.array(list(buckets), pa.list_(pa.int64())),
                })

    coded = distinct.mapInArrow(encode, "node long, copies long, v array<double>, high long, low long, buckets array<long>")
    coded = materialize(spark, coded, "vector_codes")
    placed = coded.select("node", "high", "low", F.explode("buckets").alias("bucket"))
    large = placed.groupBy("bucket").count().where(F.col("count") > BLOCK).select("bucket", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    large = materialize(spark, large, "large_buckets")
    blocks = F.coalesce("blocks", F.lit(1))
    block = F.pmod(F.xxhash64("node"), blocks).cast("int")
    cells = F.transform(F.sequence(F.lit(0), blocks - 1), lambda j: F.struct(F.least(block, j).alias("i"), F.greatest(block, j).alias("j"), block.alias("own")))
    members = placed.join(large, "bucket", "left").select("node", "high", "low", "bucket", F.explode(cells).alias("cell"))
    cell = ["bucket", "i", "j"]

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_cells(batches):
            yield from rows.filter(pa.array(_with_close_codes(rows, distance))).select(["node", *cell, "own"]).to_batches()

    gathered = members.select("node", "high", "low", "bucket", "cell.*").repartition(*cell).sortWithinPartitions(*cell)
    close = materialize(spark, gathered.mapInArrow(sift, "node long, bucket long, i int, j int, own int"), "close_codes")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in in_groups(batches, cell):
            bucket, n = rows["bucket"][0].as_py(), len(rows)
            unit, own, nodes, copies = _unit(rows["v"], bucket >> 32), *(rows[c].to_numpy() for c in ("own", "node", "copies"))
            earlier = np.concatenate([c.flatten().to_numpy() for c in rows["buckets"].chunks]).reshape(n, -1)
            earlier = earlier[:, : (bucket & 0xFFFFFFFF) >> KEY_BITS]
            groups, partners = Groups(n), np.zeros(n, np.int64)
            for at in range(0, n, 500):
                part = slice(at, min(n, at + 500))
                near = unit[part] @ unit.T >= similarity
                near[np.arange(part.stop - at), np.arange(at, part.stop)] = False
                if rows["i"][0] != rows["j"][0]:
                    near &= own[part, None] != own
                for keys in earlier.T if near.any() else []:
                    near &= keys[part, None] != keys
                partners[part] = near @ copies
                for i in np.flatnonzero(near.any(axis=1)):
                    groups.join(at + i, np.flatnonzero(near[i]))
            linked = np.flatnonzero(partners)
            if len(linked):
                yield pa.RecordBatch.from_pydict({"a": nodes[linked], "b": nodes[groups.of[linked]], "n": partners[linked]})

    fetched = close.join(coded.select("node", "copies", "v", "buckets"), "node").repartition(*cell).sortWithinPartitions(*cell)
    links = materialize(spark, fetched.mapInArrow(compare, "a long, b long, n long"), "vector_links")
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    reached = distinct.join(counts, "node", "left").join(components(links), "node", "left")
    found = reached.select("v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    out = rows.join(found, "v", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings linked by a cosine of 0.9 or more."""
    return near_vectors(read_table(spark, data_dir, "embeddings"), 0.9)
