"""Fairness, drift, promotion gate and note checks on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from cardwatch.plans.fairness import age_band, gaps_of, group_table_of
from cardwatch.plans.registry import promotion_decision


def test_group_metrics_example(spark):
    # group A: 8 rows, 3 fraud all caught, 1 false alarm; group B: 6 rows, 2 fraud, 1 caught, 0 false alarms
    a = [("A", 1, 1), ("A", 1, 1), ("A", 1, 1), ("A", 0, 1)] + [("A", 0, 0)] * 4
    b = [("B", 1, 1), ("B", 1, 0)] + [("B", 0, 0)] * 4
    rows = [(g, y, 0.9 if f else 0.1, 0.5, 40) for g, y, f in a + b]
    df = spark.createDataFrame(rows, "gender string, y int, score double, threshold double, age_at_txn int")
    t = {(r["attribute"], r["group_name"]): r for r in group_table_of(df, spark).collect()}
    assert t[("gender", "A")]["recall"] == 1.0 and t[("gender", "B")]["recall"] == 0.5
    assert t[("gender", "A")]["precision"] == pytest.approx(3 / 4)
    assert t[("gender", "A")]["fpr"] == pytest.approx(1 / 5) and t[("gender", "B")]["fpr"] == 0.0
    assert t[("age_band", "under 30")]["transactions"] == 0 and t[("age_band", "under 30")]["recall"] is None
    assert t[("age_band", "under 30")]["recall_lo"] is None
    lo, hi = t[("gender", "A")]["recall_lo"], t[("gender", "A")]["recall_hi"]
    assert 0 <= lo <= 1.0 <= hi <= 1.0
    gaps = {(r["attribute"], r["metric"]): r for r in gaps_of(group_table_of(df, spark)).collect()}
    assert gaps[("gender", "recall")]["best_group"] == "A" and gaps[("gender", "recall")]["worst_group"] == "B"
    assert gaps[("gender", "fpr")]["best_group"] == "B" and gaps[("gender", "fpr")]["ratio"] == math.inf


def test_age_bands_closed_left(spark):
    ages = [18, 29, 30, 49, 50, 69, 70, 95]
    got = [r["b"] for r in spark.createDataFrame([(a,) for a in ages], "a int").select(age_band("a").alias("b")).collect()]
    assert got == ["under 30", "under 30", "30-49", "30-49", "50-69", "50-69", "70+", "70+"]


def w1_direct(x, y):
    grid = np.sort(np.unique(np.concatenate([x, y])))
    fx = np.searchsorted(np.sort(x), grid, side="right") / len(x)
    fy = np.searchsorted(np.sort(y), grid, side="right") / len(y)
    return float(np.sum(np.abs(fx - fy)[:-1] * np.diff(grid)))


VERSIONS = "version string, status string, threshold double, val_pr_auc double, val_precision double, val_recall double, val_cost double, family string, created_at timestamp_ntz"


def _versions(spark, rows):
    t = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(*r, "f", t) for r in rows], VERSIONS)


def test_gate_rules_are_inclusive(spark):
    df = _versions(spark, [
        ("1", "champion", .5, .70, .9, .9, 100.0),
        ("2", "pending", .5, .80, .9, .79, 10.0),   # recall below
        ("3", "pending", .5, .80, .49, .9, 10.0),   # precision below
        ("4", "pending", .5, .70, .50, .80, 50.0),  # exactly on both rules, pr_auc equal to champion
    ])
    d = {r["version"]: r for r in promotion_decision(df).collect()}
    assert d["2"]["passed"] is False and d["3"]["passed"] is False
    assert d["4"]["passed"] is True and d["4"]["new_status"] == "champion"
    assert d["1"]["new_status"] == "retired" and d["1"]["passed"] is None
    assert all(len(d[v]["reasons"]) == 3 for v in "234")


def test_gate_tie_breaks_on_pr_auc_then_newer(spark):
    df = _versions(spark, [
        ("5", "pending", .5, .90, .9, .9, 10.0),
        ("6", "pending", .5, .95, .9, .9, 10.0),
        ("7", "pending", .5, .95, .9, .9, 10.0),
    ])
    d = {r["version"]: r["new_status"] for r in promotion_decision(df).collect()}
    assert d == {"5": "rejected", "6": "rejected", "7": "champion"}


def test_nothing_passes_keeps_champion(spark):
    df = _versions(spark, [("1", "champion", .5, .9, .9, .9, 1.0), ("2", "pending", .5, .95, .1, .1, 1.0)])
    d = {r["version"]: r["new_status"] for r in promotion_decision(df).collect()}
    assert d == {"1": "champion", "2": "rejected"}


NOTES = "note_id long, trans_num string, flagged boolean, recommended_action string, summary string, key_reasons array<string>"


def test_top_factor_ranking_and_ties(spark):
    from cardwatch.models.explain import FACTOR_GROUPS, top_factors_of
    from cardwatch.plans.features import MODEL_FEATURES

    values = {f: 0.0 for f in MODEL_FEATURES}
    values.update({"amt": 1.0, "log_amt": 1.0, "age_at_txn": 9.0, "hour": -2.0, "distance_km": 2.0,
                   "card_txn_count_1h": 0.5})
    row = {"trans_num": "t1", **{f"c_{f}": v for f, v in values.items()}}
    df = spark.createDataFrame([row])
    got = [(r["rank"], r["factor"], r["value"], r["direction"]) for r in top_factors_of(df, 3).orderBy("rank").collect()]
    # amount = 2.0, time_of_day = -2.0, distance = 2.0: equal |value| go in group order; age is excluded
    assert got == [(1, "amount", 2.0, "toward fraud"), (2, "time_of_day", -2.0, "away from fraud"),
                   (3, "distance", 2.0, "toward fraud")]
    with_age = top_factors_of(df, 1, exclude_protected=False).first()
    assert with_age["factor"] == "age"
    assert len(FACTOR_GROUPS) == 16


def test_tuned_parameters_refused_on_other_data():
    from cardwatch.models.train import check_tuned_params

    tuned = {"data_checksum": "100:42", "params": {"max_depth": 4}}
    assert check_tuned_params(tuned, "100:42") == {"max_depth": 4}
    with pytest.raises(ValueError):
        check_tuned_params(tuned, "101:43")
