"""Documents whose word n-gram sets are nearly equal, by a prefix-tree join.

Equal sets count as one.  Of two sets with few enough differences, at least one part agrees
when hashes are dealt over more parts than there can be differences.  So sets with an equal
part form clusters that hold every link.  Within a cluster the sets, in hash order, are a
prefix tree.  Each set walks it, sharing the overlap of common beginnings, and leaves a
subtree when the remaining lengths can't reach the similarity or all of it is linked already.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.components import Groups, components
from cardwatch.llm.groups import in_groups
from cardwatch.llm.tokens import forget_encoders
from cardwatch.llm.words import mix64, words_of
from cardwatch.session import materialize, ship_package, small_text_batches
from cardwatch.sources.tables import read_table

#: Parts compared of a set; with more parts, a pair at the very threshold is missed once in 10^12.
PARTS = 64
#: Sets that one task joins with each other; larger clusters are dealt out in pairs of such blocks.
BLOCK = 1_000
#: Sets of at most FEW elements are cut into parts in WAYS ways, since the one part in which two agree may be too small.
FEW, WAYS = 80, 8
#: In sets of about so many elements or fewer any equal part counts, since often none has more than one or two.
SMALL = 10


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Each text's distinct n-word shingles as sorted hashes; a shorter text is one shingle, one without words none."""
    forget_encoders()
    for _, words in words_of(texts, lower=True):
        runs = words.runs(n)
        for a, b in zip(words.first[:-1], words.first[1:]):
            if b - a >= n:
                yield np.unique(runs[a : b - n + 1])
            elif b > a:
                yield mix64(np.array([sum(int(h) * (i + 2) for i, h in enumerate(words.hashes[a:b])) % (1 << 64)], np.uint64))
            else:
                yield np.empty(0, np.uint64)


def identity(found: np.ndarray) -> int | None:
    """A signed 64-bit number for the set; none for an empty one."""
    return int(mix64(np.array([mix64(found).sum()])).view(np.int64)[0]) if len(found) else None


def part_keys(found: np.ndarray, similarity: float, least: int) -> np.ndarray:
    """Hashes of parts of the set.  Sets of at least this similarity have one in common, if parts of ``least`` elements do.

    For small sets parts of one element are enough.
    """
    size, keys = len(found), []
    if not size:
        return np.empty(0, np.int64)
    ratio = similarity**-3
    own = int(math.log(size + 0.5) / math.log(ratio))
    for way in range(WAYS if size <= FEW else 1):
        spread = np.sort(mix64(found + np.uint64(way))) if way else found
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix64(spread))])
        for group in (own, own + 1):
            smallest, largest = ratio**group - 0.5, ratio ** (group + 1)
            parts = int(2 * largest * (1 - similarity) / (1 + similarity) + 1e-6) + 1
            if parts == 1 or size < similarity * smallest - 1:
                continue
            edges = [(i << 64) // parts for i in range(min(parts, PARTS) + 1)]
            cuts = np.searchsorted(spread, np.array([min(e, (1 << 64) - 1) for e in edges], np.uint64))
            if parts <= PARTS:
                cuts[-1] = size
            labels = np.arange(len(cuts) - 1, dtype=np.uint64) + np.uint64((way << 40) + (group << 20))
            keys.append(mix64(sums[cuts[1:]] - sums[cuts[:-1]] + mix64(labels))[np.diff(cuts) >= (1 if smallest <= SMALL else least)])
    return np.concatenate(keys).view(np.int64) if keys else np.empty(0, np.int64)


def tree_links(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """The group of each set, joined by links of at least ``similarity``; ``sets`` are distinct."""
    order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes())
    sets = [sets[i] for i in order]
    lengths = np.array([len(s) for s in sets])
    shared = [0]  # elements that each set's beginning shares with the set before it
    for a, b in zip(sets, sets[1:]):
        n = min(len(a), len(b))
        differ = a[:n] != b[:n]
        shared.append(int(differ.argmax()) if differ.any() else n)
    shared = np.array(shared)
    need, groups, children = similarity / (1 + similarity), Groups(len(sets)), {}

    def below(low: int, high: int) -> tuple[int, np.ndarray, np.ndarray]:
        """Where the common beginning of sets low .. high-1 ends, and the parts into which they then fall."""
        if (low, high) not in children:
            if high - low == 1:
                children[low, high] = (int(lengths[low]), np.empty(0, int), np.empty(0, int))
            else:
                inner = shared[low + 1 : high]
                end = int(inner.min())
                edges = np.array([low, *(np.flatnonzero(inner == end) + low + 1), high])
                children[low, high] = (end, edges[:-1], edges[1:])
        return children[low, high]

    offsets = np.concatenate([[0], np.cumsum(lengths)])
    elements = np.unique(np.concatenate(sets), return_inverse=True)[1] if sets else np.empty(0, int)
    for i, own in enumerate(sets):
        if (groups.of[i:] == groups.of[i]).all():
            continue
        held = np.zeros(elements.max() + 1, bool)
        held[elements[offsets[i] : offsets[i + 1]]] = True
        common = np.concatenate([[0], np.cumsum(held[elements])])  # so a run's overlap with this set is one subtraction
        stack = [(0, len(sets), 0, 0)]
        while stack:
            low, high, start, overlap = stack.pop()
            if (groups.of[low:high] == groups.of[i]).all():
                continue
            end, lows, highs = below(low, high)
            overlap += int(common[offsets[low] + end] - common[offsets[low] + start])
            left = len(own) - int(np.searchsorted(own, sets[low][end - 1], "right")) if end else len(own)
            # The length, of those below, that could still come closest.
            inside = lengths[low:high]
            best = min(max(end + left, int(inside.min())), int(inside.max()))
            if overlap + min(best - end, left) < need * (len(own) + best) - 1e-6:
                continue
            later = highs > i + 1  # others met this set before
            single = later & (highs - lows == 1)
            leaves = lows[single]
            shares = overlap + common[offsets[leaves + 1]] - common[offsets[leaves] + end]
            groups.join(i, leaves[shares >= need * (len(own) + lengths[leaves]) - 1e-6])
            stack.extend((a, b, end, overlap) for a, b in zip(lows[later & ~single].tolist(), highs[later & ~single].tolist()))
    result = np.empty(len(sets), int)
    result[order] = np.array(order)[groups.of]
    return result


def near_groups(docs: DataFrame, n: int, similarity: float, least_part: int = 1) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose sets of n-word shingles link by a Jaccard similarity of at least ``similarity``.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable by links.  A text without
    words, or null, links with nothing.  Rows that repeat an id are rows of their own.  Other columns
    are not read.  ``least_part`` above 1 ignores smaller equal parts, but not of sets of up to ``SMALL``
    shingles: where many short documents share passages clusters stay small, but a pair just at the
    threshold may be missed.
    """
    ship_package(docs.sparkSession)
    small_text_batches(docs.sparkSession)
    spark = docs.sparkSession

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(identity(s), len(s), part_keys(s, similarity, least_part)) for s in shingle_sets(batch["text"], n)]
            if rows:
                sets, sizes, keys = zip(*rows)
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "set_id": pa.array(sets, pa.int64()), "n_shingles": pa.array(sizes, pa.int64()), "keys": pa.array(keys, pa.list_(pa.int64()))})

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    described = materialize(spark, texts.mapInArrow(describe, "doc_id long, set_id long, n_shingles long, keys array<long>"), "shingle_sets")
    sets = described.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_doc"), F.first("keys").alias("keys"))

    keyed = sets.select("set_id", F.explode("keys").alias("key"))
    hubs = keyed.groupBy("key").agg(F.min("set_id").alias("a"), F.max("set_id").alias("last")).where("a < last")
    clusters = components(keyed.join(hubs, "key").where("set_id > a").select("a", F.col("set_id").alias("b")))
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.struct(F.least(block, j).alias("i"), F.greatest(block, j).alias("j")))
    members = (
        clusters.join(sizes, "component").join(sets.select(F.col("set_id").alias("node"), F.col("first_doc").alias("doc_id")), "node")
        .select("doc_id", "node", "component", F.explode(cells).alias("cell"))
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in in_groups(batches, ["component", "i", "j"]):
            found = {r: s for r, s in zip(rows["node"].to_pylist(), (s for c in rows["text"].chunks for s in shingle_sets(c, n))) if identity(s) == r}
            nodes = np.array(list(found), np.int64)
            groups = tree_links(list(found.values()), similarity)
            yield pa.RecordBatch.from_pydict({"a": nodes[groups], "b": nodes})

    gathered = (
        members.join(texts, "doc_id").select("component", "cell.i", "cell.j", "node", "text")
        .repartition("component", "i", "j").sortWithinPartitions("component", "i", "j")
    )
    linked = components(gathered.mapInArrow(link, "a long, b long"))
    reached = linked.join(sets.select(F.col("set_id").alias("node"), "first_doc"), "node")
    lowest = reached.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    joined = reached.join(lowest, "component").select(F.col("node").alias("set_id"), "component_id")
    found = sets.select("set_id", "first_doc").join(joined, "set_id", "left").select("set_id", F.coalesce("component_id", "first_doc").alias("component_id"))
    return described.join(found, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 3-word shingles are at least 90 % the same."""
    return near_groups(read_table(spark, data_dir, "documents"), n=3, similarity=0.9)
