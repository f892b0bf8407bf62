"""Card state: batch aggregate equals the streaming fold; request validation."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

T0 = dt.datetime(2020, 3, 2, 12, 0, 0)


def _rows(n=120, seed=4):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        t = T0 + dt.timedelta(hours=rnd.randint(0, 24 * 20))
        rows.append((f"t{i}", rnd.randint(1, 3), t, float(rnd.randint(1, 99)), rnd.choice(["a", "b", "c"])))
    return sorted(rows, key=lambda r: (r[2], r[0]))


def _epoch(t):
    return (t - dt.datetime(1970, 1, 1)).total_seconds()


REQ = "request_id long, received_at timestamp_ntz, body string"


def _body(**over):
    # invented request body, made up for the test
    b = {"trans_num": "abc", "cc_num": 4000123, "trans_ts": "2021-01-01T00:31:15", "amt": 12.5,
         "category": "food", "dob": "1970-05-06", "city_pop": 1000, "lat": 40.0, "long": -70.0,
         "merch_lat": 40.1, "merch_long": -70.1}
    b.update(over)
    return json.dumps({k: v for k, v in b.items() if v is not ...})


def test_synthetic_lines_hold_edge_cases(spark):
    import numpy as np
    import pandas as pd

    from cardwatch.sources.synthetic import synth_transactions

    a = synth_transactions(spark, seed=42).toPandas()
    b = synth_transactions(spark, seed=42).toPandas()
    pd.testing.assert_frame_equal(a.sort_values("row_no").reset_index(drop=True),
                                  b.sort_values("row_no").reset_index(drop=True))
    base = a[a.row_no < 200]
    assert base.cc_num.nunique() == 8 and int(base.is_fraud.sum()) == 8
    assert a.trans_num.is_unique
    card = a[a.cc_num == a.loc[a.row_no == 0, "cc_num"].iloc[0]].sort_values("trans_date_trans_time")
    t = card.trans_date_trans_time.to_numpy()
    gaps = (t[None, :] - t[:, None]).astype("timedelta64[s]").astype(int)
    upper = gaps[np.triu_indices(len(t), 1)]
    assert (upper == 0).sum() >= 3 and (upper == 3600).sum() >= 3
    assert (upper == 86400).sum() >= 2 and (upper == 604800).sum() >= 1
    zips = a.groupby("cc_num").zip.first().str.len()
    assert (zips == 4).sum() >= 1
