"""Connected components of a graph given by its links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.session import materialize, ship_package

#: Links that one task joins up at a time.
PART_LINKS = 1_000_000


def smallest_reached(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of the links (a, b), and the smallest node that each one reaches by them."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, least, before = places[: len(a)], places[len(a) :], np.arange(len(nodes)), None
    while before is None or (least != before).any():
        before = least.copy()
        low = np.minimum(before[a], before[b])
        for ends in (before[a], before[b]):
            np.minimum.at(least, ends, low)
        while (least[least] != least).any():
            least = least[least]
        least = least[before]
    return nodes, nodes[least]


def _joined_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := [b for b in batches if b.num_rows]:
        nodes, least = smallest_reached(*(np.concatenate([b[c].to_numpy() for b in batches]) for c in ("high", "low")))
        yield pa.RecordBatch.from_pydict({"high": nodes[nodes > least], "low": least[nodes > least]})


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b: long) reaches, as (node, component).

    Each round, tasks join up a bounded number of links each.  If that took several tasks, larger
    neighbours and then smaller ones are linked to a node's smallest neighbour, by a partial aggregate
    joined back, so no task gathers the neighbours of a node; rounds go on until nothing changes.
    Each round is stored in the shared folder.
    """
    spark = links.sparkSession
    ship_package(spark)
    pairs = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low")
    pairs, before = materialize(spark, pairs, "component_links"), None
    while True:
        n_parts = pairs.count() // PART_LINKS + 1
        pairs = materialize(spark, pairs.repartition(n_parts).mapInArrow(_joined_up, "high long, low long"), "component_links")
        now = n_parts > 1 and pairs.distinct().agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if n_parts == 1 or now == before:
            pairs = pairs.distinct()
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).union(pairs.select("low", "low").distinct())
        before = now
        least = pairs.groupBy("high").agg(F.min("low").alias("least"))
        larger = pairs.join(least.withColumnRenamed("high", "low"), "low", "left").select("high", F.coalesce("least", "low").alias("low")).distinct()
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        pairs = materialize(spark, least.select("high", F.col("least").alias("low")).union(smaller).distinct(), "component_links")


class Groups:
    """Groups of 0 .. n-1 that links join, inside one task."""

    def __init__(self, n: int):
        self.of = np.arange(n)

    def join(self, i: int, others: np.ndarray) -> None:
        found = np.unique(self.of[np.append(others, i)])
        if len(found) == 2:
            self.of[self.of == found[1]] = found[0]
        elif len(found) > 2:
            self.of[np.isin(self.of, found)] = found[0]
