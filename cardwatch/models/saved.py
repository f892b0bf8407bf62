"""Registered models from their saved tables: scores and exact contributions.

``model_terms`` holds the terms of linear versions, ``model_nodes`` the trees of boosted ones.
Both describe models, not data, so they are read once and sent along with the function that
evaluates them.  Rows are evaluated in Arrow batches, in the task that holds them, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from cardwatch.plans.features import CATEGORICAL_FEATURES, MODEL_FEATURES
from cardwatch.session import ship_package
from cardwatch.sources.tables import read_table

#: Nodes and terms that the registry may hold; beyond it, name the versions that are needed.
MOST_PARTS = 1_000_000
POSITION = {feature: i for i, feature in enumerate(MODEL_FEATURES)}


class LinearModel:
    """A sum of coefficients times standardised inputs."""

    def __init__(self, terms: list[Row]):
        self.terms = sorted(terms, key=lambda term: term["term_id"])

    def contributions(self, rows: pd.DataFrame) -> tuple[np.ndarray, float]:
        """What each model feature adds to each row's log-odds, and what all rows start from."""
        found, base = np.zeros((len(rows), len(MODEL_FEATURES))), 0.0
        for term in self.terms:
            kind, scaled = term["kind"], term["coef"] / term["scale"]
            if kind == "intercept":
                base += scaled * (1 - term["mean"])
                continue
            values = rows[term["feature"]]
            if kind == "value":
                values = values.fillna(term["fill"])
            elif kind == "missing":
                values = values.isna()
            else:
                values = values == term["category"]
            found[:, POSITION[term["feature"]]] += scaled * (values.to_numpy(float) - term["mean"])
        return found, base

    def log_odds(self, rows: pd.DataFrame) -> np.ndarray:
        found, base = self.contributions(rows)
        return base + found.sum(axis=1)


class BoostedModel:
    """A sum of decision trees."""

    def __init__(self, nodes: list[Row]):
        self.nodes = {node["node_id"]: node for node in nodes}
        self.splits = [node for node in nodes if node["kind"] != "leaf"]
        below = {child for node in self.splits for child in (node["left_id"], node["right_id"])}
        self.roots = sorted(self.nodes.keys() - below)

    def _left(self, rows: pd.DataFrame) -> dict[int, np.ndarray]:
        """For each split, the rows that go left."""
        left = {}
        for node in self.splits:
            values = rows[node["feature"]]
            chosen = values.isin(node["categories"]) if node["kind"] == "category" else values < node["threshold"]
            left[node["node_id"]] = np.where(values.isna(), node["null_left"], chosen).astype(bool)
        return left

    def log_odds(self, rows: pd.DataFrame) -> np.ndarray:
        left, total = self._left(rows), np.zeros(len(rows))
        for root in self.roots:
            waiting = [(root, np.ones(len(rows), bool))]
            while waiting:
                node_id, here = waiting.pop()
                node = self.nodes[node_id]
                if node["kind"] == "leaf":
                    total[here] += node["value"]
                else:
                    waiting += [(node["left_id"], here & left[node_id]), (node["right_id"], here & ~left[node_id])]
        return total

    def leaves(self) -> Iterator[tuple[float, dict[str, tuple[float, list[tuple[int, bool]]]]]]:
        """Each leaf's value and, by feature, the share of cover on its way there and the turns it takes."""
        for root in self.roots:
            waiting = [(root, {})]
            while waiting:
                node_id, way = waiting.pop()
                node = self.nodes[node_id]
                if node["kind"] == "leaf":
                    yield node["value"], way
                    continue
                sides = {True: self.nodes[node["left_id"]], False: self.nodes[node["right_id"]]}
                cover = sum(side["cover"] for side in sides.values())
                for goes_left, side in sides.items():
                    share, turns = way.get(node["feature"], (1.0, []))
                    share *= side["cover"] / cover if cover else 0.5
                    waiting.append((side["node_id"], {**way, node["feature"]: (share, [*turns, (node_id, goes_left)])}))

    def contributions(self, rows: pd.DataFrame) -> tuple[np.ndarray, float]:
        """Shapley values of the features for each row's log-odds, and the value with no feature known.

        Towards one leaf, a row is known by the features whose turns it takes.  So each leaf needs the
        values of such patterns only once, and every row looks up its own.
        """
        left, found, base = self._left(rows), np.zeros((len(rows), len(MODEL_FEATURES))), 0.0
        for value, way in self.leaves():
            shares = np.array([share for share, _ in way.values()])
            base += value * shares.prod()
            if not way:
                continue
            pattern = np.zeros(len(rows), int)
            for i, (_, turns) in enumerate(way.values()):
                follows = np.logical_and.reduce([left[node] == goes_left for node, goes_left in turns])
                pattern |= follows.astype(int) << i
            met, index = np.unique(pattern, return_inverse=True)
            found[:, [POSITION[feature] for feature in way]] += value * leaf_credits(met, shares)[index]
        return found, base


def leaf_credits(patterns: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Shapley values of features for reaching a leaf worth 1.

    Bit i of a pattern says whether feature i leads there; when it isn't known, ``shares[i]`` of the
    cover does.  The weight of a set of s out of n - 1 other features is the integral of
    t^s (1 - t)^(n - 1 - s) over 0..1, so the mean over all orders is the integral of a polynomial,
    which Gauss-Legendre points give exactly.
    """
    n = len(shares)
    points, weights = np.polynomial.legendre.leggauss(n // 2 + 1)
    t = ((points + 1) / 2)[:, None, None]
    leads = (patterns[:, None] >> np.arange(n)) & 1
    partly = t * leads + (1 - t) * shares
    others = np.stack([np.delete(partly, i, axis=2).prod(axis=2) for i in range(n)], axis=2)
    return (leads - shares) * np.tensordot(weights / 2, others, axes=1)


def champion_version(versions: DataFrame) -> str:
    """The registry's champion."""
    found = versions.where("status = 'champion'").select("version").orderBy(F.col("version").cast("long").desc()).first()
    if found is None:
        raise LookupError("the registry has no champion")
    return found["version"]


def champion_threshold(versions: DataFrame) -> float:
    """The champion's registered threshold; a champion without one is an error."""
    version = champion_version(versions)
    found = versions.where(F.col("version") == version).select("threshold").first()["threshold"]
    if found is None:
        raise ValueError(f"champion {version} has no threshold")
    return float(found)


def model_of(parts: list[Row]) -> LinearModel | BoostedModel:
    """The model that saved terms or nodes of one version describe."""
    return LinearModel(parts) if "term_id" in parts[0] else BoostedModel(parts)


def base_value(model: LinearModel | BoostedModel) -> float:
    """What every row's log-odds start from."""
    none = pd.DataFrame({f: pd.Series(dtype="object" if f in CATEGORICAL_FEATURES else "float64") for f in MODEL_FEATURES})
    return float(model.contributions(none)[1])


def saved_models(spark: SparkSession, data_dir: str, versions: list[str]) -> dict[str, LinearModel | BoostedModel]:
    """The models of ``versions``; a version without a saved model is an error."""
    models = {}
    for table, kind in (("model_terms", LinearModel), ("model_nodes", BoostedModel)):
        parts = read_table(spark, data_dir, table).where(F.col("version").isin(versions)).limit(MOST_PARTS + 1).collect()
        if len(parts) > MOST_PARTS:
            raise ValueError(f"{table} holds more than {MOST_PARTS} rows for these versions")
        by_version: dict[str, list[Row]] = {}
        for part in parts:
            by_version.setdefault(part["version"], []).append(part)
        models |= {version: kind(own) for version, own in by_version.items()}
    if missing := set(versions) - models.keys():
        raise LookupError(f"no saved model for versions {sorted(missing)}")
    return models


def _evaluated(rows: DataFrame, keep: list[str], models: dict, added: StructType, evaluate) -> DataFrame:
    """The ``keep`` columns of each row once per version, with what ``evaluate(model, inputs)`` returns."""
    ship_package(rows.sparkSession)
    kept = rows.select(*keep).schema
    inputs = [F.col(f).cast("string" if f in CATEGORICAL_FEATURES else "double").alias(f"input_{f}") for f in MODEL_FEATURES]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [batch.column(i) for i in range(len(keep))]
            values = pd.DataFrame({f: batch.column(len(keep) + i).to_pandas() for i, f in enumerate(MODEL_FEATURES)})
            for version, model in models.items():
                columns = [pa.array([version] * len(values), pa.string()), *evaluate(model, values)]
                yield pa.RecordBatch.from_arrays([*own, *columns], names=[*keep, "version", *added.names])

    schema = StructType([*kept.fields, *StructType().add("version", StringType()).fields, *added.fields])
    return rows.select(*keep, *inputs).mapInArrow(run, schema)


def scored(rows: DataFrame, keep: list[str], models: dict) -> DataFrame:
    """``keep``, version and score, the probability of fraud, for each row (with the 18 model features) and model."""
    return _evaluated(
        rows, keep, models, StructType().add("score", DoubleType()),
        lambda model, values: [pa.array(1 / (1 + np.exp(-model.log_odds(values))))],
    )


def explained(rows: DataFrame, keep: list[str], models: dict) -> DataFrame:
    """``keep``, version, score, base_value and one column ``c_<feature>`` with each model feature's contribution."""

    def evaluate(model, values: pd.DataFrame) -> list[pa.Array]:
        found, base = model.contributions(values)
        ends = np.arange(len(found) + 1, dtype=np.int32) * len(MODEL_FEATURES)
        score = 1 / (1 + np.exp(-model.log_odds(values)))
        return [pa.array(score), pa.array(np.full(len(found), base)), pa.ListArray.from_arrays(ends, found.ravel())]

    added = StructType().add("score", DoubleType()).add("base_value", DoubleType()).add("contributions", ArrayType(DoubleType()))
    columns = [F.col("contributions")[i].alias(f"c_{feature}") for i, feature in enumerate(MODEL_FEATURES)]
    return _evaluated(rows, keep, models, added, evaluate).select(*keep, "version", "score", "base_value", *columns)
