"""Row-level features and strictly-earlier card windows on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cardwatch.functions import scalars as S
from cardwatch.operators.history import card_history


def _one(spark, expr, schema_rows, schema):
    return spark.createDataFrame(schema_rows, schema).select(expr.alias("v")).collect()


def test_haversine_one_degree(spark):
    v = _one(spark, S.haversine_km("a", "b", "c", "d"), [(0.0, 0.0, 1.0, 0.0)], "a double, b double, c double, d double")
    assert abs(v[0]["v"] - 111.19) < 0.01


def test_age_on_leap_day_birthday(spark):
    rows = [(dt.date(2019, 2, 28), dt.date(1988, 2, 29)), (dt.date(2019, 3, 1), dt.date(1988, 2, 29)),
            (dt.date(2020, 2, 29), dt.date(1988, 2, 29))]
    got = [r["v"] for r in _one(spark, S.age_in_years("d", "b"), rows, "d date, b date")]
    assert got == [30, 31, 32]


def test_night_flag_bounds(spark):
    rows = [(h,) for h in (5, 6, 21, 22, 0)]
    assert [r["v"] for r in _one(spark, S.is_night("h"), rows, "h int")] == [1, 0, 0, 1, 1]


def test_iso_weekday(spark):
    rows = [(dt.datetime(2024, 1, 1, 10),), (dt.datetime(2024, 1, 7, 10),)]  # Monday, Sunday
    assert [r["v"] for r in _one(spark, S.iso_day_of_week("t"), rows, "t timestamp_ntz")] == [1, 7]


def _txns(spark, rows):
    """rows: (trans_num, cc_num, ts, amt, category)."""
    return spark.createDataFrame(rows, "trans_num string, cc_num long, trans_ts timestamp_ntz, amt double, category string")


def _hist(spark, rows, chunk_days=7):
    df = card_history(_txns(spark, rows), carry=["trans_ts"], chunk_days=chunk_days)
    return {r["trans_num"]: r for r in df.collect()}


T0 = dt.datetime(2020, 3, 2, 12, 0, 0)


def test_window_far_edge_is_included(spark):
    rows = [("a", 1, T0, 10.0, "x")]
    for name, secs in [("h", 3600), ("h1", 3601), ("d", 86400), ("d1", 86401), ("w", 604800), ("w1", 604801)]:
        rows.append((name, 1, T0 + dt.timedelta(seconds=secs), 1.0, "y"))
    # each probe on its own card copy so probes do not see each other
    rows = [rows[0]] + [(n, i + 2, t, a, c) for i, (n, _, t, a, c) in enumerate(rows[1:])]
    rows += [(f"a{i}", i + 2, T0, 10.0, "x") for i in range(6)]
    h = _hist(spark, rows)
    assert h["h"]["card_txn_count_1h"] == 1 and h["h1"]["card_txn_count_1h"] == 0
    assert h["d"]["card_txn_count_24h"] == 1 and h["d1"]["card_txn_count_24h"] == 0
    assert h["w"]["card_txn_count_7d"] == 1 and h["w1"]["card_txn_count_7d"] == 0
    assert h["d"]["card_amt_sum_24h"] == 10.0 and h["d1"]["card_amt_sum_24h"] == 0.0


def test_same_second_rows_never_see_each_other(spark):
    rows = [("p", 1, T0, 10.0, "x"), ("q", 1, T0 + dt.timedelta(seconds=100), 20.0, "y"),
            ("r", 1, T0 + dt.timedelta(seconds=100), 30.0, "y"), ("s", 1, T0 + dt.timedelta(seconds=160), 40.0, "y")]
    h = _hist(spark, rows)
    for k in ("q", "r"):
        assert h[k]["card_txn_number"] == 1
        assert h[k]["secs_since_last_txn"] == 100.0
        assert h[k]["category_txns_prior"] == 0
    assert h["s"]["card_txn_number"] == 3
    assert h["s"]["secs_since_last_txn"] == 60.0
    assert h["s"]["category_txns_prior"] == 2
    assert h["p"]["card_avg_amt_prior"] is None and h["p"]["secs_since_last_txn"] is None


def brute_force(rows):
    """Pairwise scan: the definition of every history value, for small inputs."""
    df = pd.DataFrame(rows, columns=["trans_num", "cc_num", "ts", "amt", "category"])
    out = {}
    for r in df.itertuples():
        hist = df[(df.cc_num == r.cc_num) & (df.ts < r.ts)]
        gap = (r.ts - hist.ts).dt.total_seconds()
        n = len(hist)
        avg = hist.amt.mean() if n else None
        out[r.trans_num] = {
            "card_txn_count_1h": int((gap <= 3600).sum()),
            "card_txn_count_24h": int((gap <= 86400).sum()),
            "card_txn_count_7d": int((gap <= 604800).sum()),
            "card_amt_sum_24h": float(hist.amt[gap <= 86400].sum()),
            "card_txn_number": n,
            "card_avg_amt_prior": avg,
            "amt_to_card_avg_ratio": (r.amt / avg) if avg else None,
            "secs_since_last_txn": float(gap.min()) if n else None,
            "category_txns_prior": int((hist.category == r.category).sum()),
        }
    return out


@pytest.mark.parametrize("chunk_days", [7, 10, 30])
def test_history_matches_brute_force_across_chunks(spark, chunk_days):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        card = 1 if i < 250 else rnd.randint(2, 6)  # one hot card holding most rows
        # coarse times so ties and exact 1 h / 24 h / 7 d gaps are frequent; spans many chunks
        t = T0 + dt.timedelta(hours=rnd.randint(0, 24 * 60))
        rows.append((f"t{i}", card, t, float(rnd.randint(1, 500)), rnd.choice(["a", "b", "c", "A ", "b"])))
    want = brute_force(rows)
    got = _hist(spark, rows, chunk_days)
    assert set(got) == set(want)
    for k, w in want.items():
        for col, v in w.items():
            g = got[k][col]
            if v is None:
                assert g is None, (k, col)
            else:
                assert g == pytest.approx(v, rel=1e-9, abs=1e-9), (k, col, g, v)


def test_chunk_must_cover_week(spark):
    with pytest.raises(ValueError):
        card_history(_txns(spark, [("a", 1, T0, 1.0, "x")]), carry=[], chunk_days=3)


def test_feature_order_independent(spark, sf001):
    from cardwatch.plans.features import features_from_transactions
    from cardwatch.sources.load import transactions

    txns = transactions(spark, sf001)
    a = features_from_transactions(txns).orderBy("trans_num").toPandas()
    b = features_from_transactions(txns.orderBy(F.rand(3)).repartition(5)).orderBy("trans_num").toPandas()
    pd.testing.assert_frame_equal(a, b)


def test_model_inputs_exclude_personal_and_protected_columns():
    from cardwatch.plans.features import MODEL_FEATURES, PII_COLUMNS, PROTECTED_COLUMNS

    assert len(MODEL_FEATURES) == 18
    assert not set(MODEL_FEATURES) & set(PII_COLUMNS + PROTECTED_COLUMNS + ["is_fraud", "source"])


def test_prepare_features_orders_casts_and_refuses_missing(spark, sf001):
    from cardwatch.plans.features import MODEL_FEATURES, features, prepare_features

    feats = features(spark, sf001)
    prepared = prepare_features(feats)
    assert prepared.columns == MODEL_FEATURES
    assert dict(prepared.dtypes)["category"] == "string" and dict(prepared.dtypes)["hour"] == "double"
    with pytest.raises(ValueError):
        prepare_features(feats.drop("distance_km"))
