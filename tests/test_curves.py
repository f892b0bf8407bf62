"""Threshold operators on literal scored sets, and the distributed running totals."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cardwatch.operators import curves as C
from cardwatch.operators.prefix import running_totals


def scored(spark, y, s, a):
    rows = [("g", int(yy), float(ss), float(aa)) for yy, ss, aa in zip(y, s, a)]
    return spark.createDataFrame(rows, "g string, y int, score double, amt double")


def test_cost_curve_worked_example(spark):
    df = scored(spark, [1, 0, 1, 0, 0], [.9, .8, .6, .3, .1], [100, 10, 50, 20, 5])
    curve = C.cost_curve_of(df, ["g"]).orderBy(F.col("threshold").desc()).collect()
    assert [r["threshold"] for r in curve] == [math.inf, .9, .8, .6, .3, .1]
    assert [r["cost"] for r in curve] == [150, 50, 55, 5, 10, 15]
    best = C.best_cost_of(C.cost_curve_of(df, ["g"]), ["g"]).first()
    assert best["threshold"] == .6
    assert C.pr_auc_of(C.cost_curve_of(df, ["g"]), ["g"]).first()["pr_auc"] == pytest.approx(0.8333, abs=1e-4)


def test_cost_and_f1_pick_different_thresholds(spark):
    df = scored(spark, [1, 0, 1], [.9, .8, .7], [100, 30, 2])
    curve = C.cost_curve_of(df, ["g"])
    b = C.best_cost_of(curve, ["g"]).first()
    f = C.best_f1_of(curve, ["g"]).first()
    assert (b["threshold"], b["cost"]) == (.9, 2)
    assert (f["threshold"], f["cost"]) == (.7, 5)


def test_ties_flag_together(spark):
    curve = C.cost_curve_of(scored(spark, [1, 0, 0], [.5, .5, .2], [1, 1, 1]), ["g"]).orderBy(F.col("threshold").desc())
    rows = curve.collect()
    assert [r["threshold"] for r in rows] == [math.inf, .5, .2]
    assert [r["tp"] for r in rows] == [0, 1, 1]
    assert [r["fp"] for r in rows] == [0, 1, 2]


def test_equal_cost_goes_to_infinity(spark):
    b = C.best_cost_of(C.cost_curve_of(scored(spark, [0, 1], [.9, .1], [7, 5]), ["g"]), ["g"]).first()
    assert b["threshold"] == math.inf


def test_amount_rule_threshold(spark):
    df = scored(spark, [1, 1, 0, 0, 0], [900, 600, 500, 40, 10], [900, 600, 500, 40, 10])
    assert C.best_cost_of(C.cost_curve_of(df, ["g"]), ["g"]).first()["threshold"] == 600


def brute_curve(y, s, a, fp_cost=5.0):
    out = {}
    for h in [math.inf, *sorted(set(s), reverse=True)]:
        f = s >= h
        tp, fp = int((f & (y == 1)).sum()), int((f & (y == 0)).sum())
        missed = float(a[~f & (y == 1)].sum())
        out[h] = (tp, fp, missed + fp_cost * fp)
    return out


def test_curve_equals_per_threshold_evaluation_with_ties(spark):
    rng = np.random.default_rng(11)
    y = rng.integers(0, 2, 300)
    s = np.round(rng.random(300), 1)  # heavy ties
    a = np.round(rng.random(300) * 100, 2)
    want = brute_curve(y, s, a)
    got = C.cost_curve_of(scored(spark, y, s, a), ["g"]).collect()
    assert len(got) == len(want)
    for r in got:
        tp, fp, cost = want[r["threshold"]]
        assert (r["tp"], r["fp"]) == (tp, fp)
        assert r["cost"] == pytest.approx(cost, abs=1e-6)
    # ROC-AUC equals the probability that fraud outscores legit (ties count one half)
    pos, neg = s[y == 1], s[y == 0]
    p = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    roc = C.roc_auc_of(C.cost_curve_of(scored(spark, y, s, a), ["g"]), ["g"]).first()["roc_auc"]
    assert roc == pytest.approx(p, rel=1e-12)


def test_no_fraud_gives_null_aucs(spark):
    curve = C.cost_curve_of(scored(spark, [0, 0], [.4, .2], [1, 2]), ["g"])
    assert C.pr_auc_of(curve, ["g"]).first()["pr_auc"] is None
    assert C.roc_auc_of(curve, ["g"]).first()["roc_auc"] is None


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_match_cumsum(spark, descending):
    rnd = random.Random(5)
    rows = [(g, float(k), rnd.randint(0, 9)) for g in ("a", "b") for k in rnd.sample(range(5000), 700)]
    df = spark.createDataFrame(rows, "g string, k double, v long")
    got = running_totals(df, ["g"], "k", ["v"], descending=descending, buckets=16).toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "k", "v"]).sort_values(["g", "k"], ascending=[True, not descending])
    pdf["want"] = pdf.groupby("g")["v"].cumsum()
    m = got.merge(pdf, on=["g", "k"])
    assert len(m) == len(rows)
    assert (m["v_cum"] == m["want"]).all()
