"""Saved models: scores, exact contributions, and live scoring with the champion."""

from __future__ import annotations

import itertools
import json
import math
import os

import numpy as np
import pandas as pd
import pytest

from cardwatch.models.saved import POSITION, BoostedModel, LinearModel, saved_models
from cardwatch.plans import live, registered
from cardwatch.plans.features import MODEL_FEATURES

# A made-up tree: splits on amt twice, on category and on a feature that may be null.
TREE = [
    dict(node_id=1, kind="number", feature="amt", threshold=50.0, categories=[], null_left=False, left_id=2, right_id=3, cover=100.0, value=0.0),
    dict(node_id=2, kind="category", feature="category", threshold=0.0, categories=["a", "b"], null_left=False, left_id=4, right_id=5, cover=70.0, value=0.0),
    dict(node_id=3, kind="number", feature="secs_since_last_txn", threshold=10.0, categories=[], null_left=True, left_id=6, right_id=7, cover=30.0, value=0.0),
    dict(node_id=4, kind="leaf", feature="", threshold=0.0, categories=[], null_left=False, left_id=4, right_id=4, cover=20.0, value=1.5),
    dict(node_id=5, kind="number", feature="amt", threshold=20.0, categories=[], null_left=False, left_id=8, right_id=9, cover=50.0, value=0.0),
    dict(node_id=6, kind="leaf", feature="", threshold=0.0, categories=[], null_left=False, left_id=6, right_id=6, cover=5.0, value=-2.0),
    dict(node_id=7, kind="leaf", feature="", threshold=0.0, categories=[], null_left=False, left_id=7, right_id=7, cover=25.0, value=0.25),
    dict(node_id=8, kind="leaf", feature="", threshold=0.0, categories=[], null_left=False, left_id=8, right_id=8, cover=10.0, value=3.0),
    dict(node_id=9, kind="leaf", feature="", threshold=0.0, categories=[], null_left=False, left_id=9, right_id=9, cover=40.0, value=-1.0),
    dict(node_id=20, kind="leaf", feature="", threshold=0.0, categories=[], null_left=False, left_id=20, right_id=20, cover=100.0, value=-4.0),
]
ROWS = [("a", 10.0, 5.0), ("c", 10.0, None), ("c", 30.0, 50.0), (None, 30.0, 5.0), ("b", 50.0, None), ("a", 90.0, 10.0)]


def _frame() -> pd.DataFrame:
    rows = pd.DataFrame({f: np.zeros(len(ROWS)) for f in MODEL_FEATURES})
    rows["category"], rows["amt"], rows["secs_since_last_txn"] = (pd.Series(c) for c in zip(*ROWS))
    return rows


def _value(node_id: int, row, known: set[str]) -> float:
    """The tree's value for a row of which only some features are known."""
    nodes = {n["node_id"]: n for n in TREE}
    node = nodes[node_id]
    if node["kind"] == "leaf":
        return node["value"]
    sides = nodes[node["left_id"]], nodes[node["right_id"]]
    if node["feature"] not in known:
        return sum(s["cover"] * _value(s["node_id"], row, known) for s in sides) / node["cover"]
    x = row[node["feature"]]
    left = node["null_left"] if pd.isna(x) else x in node["categories"] if node["kind"] == "category" else x < node["threshold"]
    return _value(sides[0 if left else 1]["node_id"], row, known)


def test_tree_contributions_are_means_over_all_orders():
    rows, model = _frame(), BoostedModel(TREE)
    found, base = model.contributions(rows)
    names = ["amt", "category", "secs_since_last_txn"]
    orders = list(itertools.permutations(names))
    assert base == pytest.approx(_value(1, None, set()) - 4)
    for i, row in rows.iterrows():
        for name in names:
            gains = [_value(1, row, {*o[: o.index(name)], name}) - _value(1, row, set(o[: o.index(name)])) for o in orders]
            assert found[i, POSITION[name]] == pytest.approx(sum(gains) / len(orders))
        assert base + found[i].sum() == pytest.approx(_value(1, row, set(names)) - 4)
    assert model.log_odds(rows) == pytest.approx(base + found.sum(axis=1))


def test_linear_terms():
    term = dict(feature="secs_since_last_txn", category="", fill=0.0, mean=0.0, scale=1.0)
    model = LinearModel([
        {**term, "term_id": 1, "kind": "intercept", "coef": -1.0},
        {**term, "term_id": 2, "kind": "value", "fill": 7.0, "mean": 5.0, "scale": 2.0, "coef": 3.0},
        {**term, "term_id": 3, "kind": "missing", "mean": 0.5, "coef": 1.0},
        {**term, "term_id": 4, "kind": "category", "feature": "category", "category": "a", "coef": 10.0},
    ])
    want = [-1 + 0 - 0.5 + 10, -1 + 3 + 0.5, -1 + 67.5 - 0.5, -1 + 0 - 0.5, -1 + 3 + 0.5, -1 + 7.5 - 0.5 + 10]
    assert model.log_odds(_frame()) == pytest.approx(want)


def test_contributions_add_up_to_registry_scores(spark, sf001):
    scores = registered.score_registry(spark, sf001).toPandas().set_index(["version", "trans_num"])
    assert scores.index.is_unique and scores["score"].between(0, 1).all()
    parts = registered.tree_contributions(spark, sf001).toPandas()
    total = parts.groupby(["version", "trans_num"]).agg(parts=("contribution", "sum"), base=("base_value", "first"), n=("feature", "nunique"))
    p = scores.loc[total.index, "score"]
    assert (total["n"] == len(MODEL_FEATURES)).all()
    assert np.allclose(total["parts"] + total["base"], np.log(p / (1 - p)))


def test_decisions_have_fitting_reasons(spark, sf001):
    rows = registered.explain_decisions(spark, sf001).toPandas()
    assert len(rows) and set(rows["decision"]) <= {"flagged", "approved"}
    assert (rows["recommended_action"] == rows["decision"].map({"flagged": "review", "approved": "approve"})).all()
    assert rows["reasons"].map(lambda r: 1 <= len(r) <= 3 and "age" not in r).all()


def test_unknown_version_is_an_error(spark, sf001):
    with pytest.raises(LookupError, match="no saved model"):
        saved_models(spark, sf001, ["no such version"])


def test_replay_gives_the_scores_of_the_feature_table(spark, sf001):
    replayed = live.replay_results(spark, sf001).toPandas().set_index("trans_num")
    scores = registered.score_registry(spark, sf001).where("version = '7'").toPandas().set_index("trans_num")
    assert len(replayed) and (replayed["status"] == "scored").all()
    assert np.allclose(replayed["score"], scores.loc[replayed.index, "score"])


def test_request_batches(spark, sf001, tmp_path):
    """Made-up requests of a new card, three to a batch."""
    for name in ("card_txns", "model_versions", "model_nodes", "model_terms"):
        os.symlink(os.path.join(sf001, f"{name}.parquet"), tmp_path / f"{name}.parquet")

    def body(trans_num: str, minute: int) -> str:
        return json.dumps(dict(
            trans_num=trans_num, cc_num=12345, trans_ts=f"2021-01-01T10:{minute:02d}:00", amt=10.5, category="trips", dob="1980-01-01",
            city_pop=1000, lat=1.0, long=2.0, merch_lat=1.5, merch_long=2.5,
        ))

    bodies = [body("late", 9), "{", body("early", 5), body("early", 9), body("too late", 6), body("last", 30), body("only", 31)]
    arrival = pd.to_datetime([f"2021-01-01 11:00:{i:02d}" for i in range(len(bodies))])
    table = pd.DataFrame({"request_id": range(100, 100 + len(bodies)), "received_at": arrival.astype("datetime64[us]"), "body": bodies})
    table.sample(frac=1, random_state=1).to_parquet(tmp_path / "txn_requests.parquet")

    rows = live.score_request_batches(spark, str(tmp_path), batch_size=3).toPandas().sort_values("request_id")
    assert list(zip(rows["batch_no"], rows["position"])) == [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (2, 3), (3, 1)]
    assert rows["error"].where(rows["error"].notna(), None).tolist() == [None, "invalid", None, None, "out_of_order", None, None]
    assert rows["duplicate"].tolist() == [False, None, False, True, None, False, False]
    assert rows["recorded"].tolist() == [True, None, True, False, None, True, True]
    assert [math.isnan(s) for s in rows["score"]] == [False, True, False, False, True, False, False]
    assert rows["trans_num"].isna().tolist() == [False, True, False, False, False, False, False]
