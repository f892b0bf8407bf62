"""Data-quality rules fail exactly when their column is broken (mutation style)."""

from __future__ import annotations

import datetime as dt

import pytest
from cardwatch.sources.load import checked_lines

COLS = (
    "row_no long, trans_date_trans_time timestamp_ntz, cc_num long, merchant string, category string, amt double, "
    "first string, last string, gender string, street string, city string, state string, zip string, lat double, "
    "long double, city_pop long, job string, dob date, trans_num string, unix_time long, merch_lat double, "
    "merch_long double, is_fraud long, file_name string"
)
T0 = dt.datetime(2020, 1, 1, 0, 0, 0)


def line(i, file_name="train_000.csv", **over):
    # invented card-holder values, made up for the test
    ts = T0 + dt.timedelta(hours=i)
    row = dict(
        row_no=i, trans_date_trans_time=ts, cc_num=1000 + i % 3, merchant="m", category="food", amt=10.0,
        first="Ann", last="Lee", gender="F", street="1 Road", city="Town", state="TX", zip="12345", lat=30.0,
        long=-90.0, city_pop=1000, job="job", dob=dt.date(1980, 1, 1), trans_num=f"id{file_name[:2]}{i}",
        unix_time=int((ts - dt.datetime(1970, 1, 1)).total_seconds()), merch_lat=30.1, merch_long=-90.1,
        is_fraud=1 if i == 2 else 0, file_name=file_name,
    )
    row.update(over)
    return tuple(row[c.split()[0]] for c in COLS.split(", "))


def test_reused_id_quarantines_both_lines(spark):
    rows = [line(i) for i in range(4)]
    rows[1] = line(1, trans_num="dup")
    rows[2] = line(2, trans_num="dup")
    rows.append(rows[3])  # identical repeat: not a violation
    checked = {r["row_no"]: r["problems"] for r in checked_lines(spark.createDataFrame(rows, COLS)).collect()}
    assert checked[1] == ["pk_unique"] and checked[2] == ["pk_unique"]
    assert checked[3] == [] and checked[0] == []
