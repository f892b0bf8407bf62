"""Laws that results of jobs without an SQL statement must keep."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from cardwatch.plans import exploration, fairness, features


def test_approximate_medians_are_amounts_near_the_middle(spark, sf01):
    rows = exploration.train_rows(spark, sf01).select("is_fraud", "amt").toPandas()
    for r in exploration.median_by_class_approx(spark, sf01).collect():
        own = rows[rows["is_fraud"] == r["is_fraud"]]["amt"]
        assert r["rows"] == len(own) and r["median_amt"] in set(own)
        assert (own < r["median_amt"]).sum() - len(own) / 10_000 - 1 <= len(own) / 2 <= (own <= r["median_amt"]).sum() + len(own) / 10_000 + 1


def test_samples_are_exact_and_repeatable(spark, sf01):
    first, again = (exploration.stratified_sample(spark, sf01, n=50).toPandas() for _ in range(2))
    test = exploration.with_split(exploration.static_rows(spark, sf01)).where("split = 'test'").select("trans_num", "trans_ts").toPandas()
    per_month = test.groupby(test["trans_ts"].dt.strftime("%Y-%m")).size().clip(upper=50)
    taken = first.merge(test[["trans_num"]].assign(month_=test["trans_ts"].dt.strftime("%Y-%m")), on="trans_num")
    assert taken.groupby("month_").size().to_dict() == per_month.to_dict()
    assert set(first["trans_num"]) == set(again["trans_num"])


def test_a_split_without_fraud_stops_training_only(spark, sf01):
    """The validation rows of this folder hold no fraud."""
    found = {r["split"]: r for r in features.split_summary(spark, sf01).collect()}
    assert found["validation"]["fraud"] == 0 and found["validation"]["legit_per_fraud"] is None
    with pytest.raises(ValueError, match="validation"):
        features.split_summary(spark, sf01, gate=True)
    made = pd.DataFrame({"split": ["train"] * 4 + ["test"], "is_fraud": [0, 0, 0, 1, 0]})
    assert {r["split"]: r["legit_per_fraud"] for r in features.split_summary_of(spark.createDataFrame(made)).collect()} == {"train": 3, "test": None}


def test_audit_gives_the_gaps_of_all_metrics(spark, sf01):
    audit = fairness.fairness_audit(spark, sf01).collect()
    assert {(r["attribute"], r["metric"]) for r in audit} == {(a, m) for a in ("gender", "age_band") for m in ("recall", "precision", "fpr")}
    assert sorted(map(str, audit)) == sorted(map(str, fairness.fairness_gaps(spark, sf01).collect()))
