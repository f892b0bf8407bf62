"""Seeded synthetic raw transactions that always contain the window edge cases.

Rows come from ``spark.range`` with seeded ``rand``/``randn`` columns, and the
event times are a distributed running sum of seeded gaps, so the generator runs
distributed for any size.  Edge rows are copies of the first line shifted by
0 s (three), 1 h (three), 24 h (two) and 7 d (one), appended with
``unionByName``.  Every third card has 4-digit zip codes (a lost leading zero),
as raw files do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators.prefix import running_totals

START = dt.datetime(2019, 1, 1)
EDGE_SHIFTS_S = [0, 0, 0, 3600, 3600, 3600, 86400, 86400, 604800]
CATEGORIES = ["food", "fuel", "travel", "online", "retail", "health", "leisure", "home"]  # made-up codes


def synth_transactions(spark: SparkSession, n_rows: int = 200, n_cards: int = 8, n_fraud: int = 8,
                       seed: int = 42) -> DataFrame:
    """n_rows seeded lines plus edge rows; exactly n_cards cards and n_fraud fraud lines among the n_rows."""
    if n_fraud > n_rows or n_cards > n_rows:
        raise ValueError("n_fraud and n_cards must not exceed n_rows")
    ids = spark.range(n_rows).withColumnRenamed("id", "row_no")
    card_idx = (F.col("row_no") % n_cards).cast("long")
    # gaps of 1 s to 12 h between consecutive lines: a cumulative sum over a seeded draw
    gap = (F.floor(F.rand(seed) * 43_199) + 1).cast("long")
    base = ids.select(
        "row_no", card_idx.alias("card_idx"), gap.alias("gap"),
        F.rand(seed + 1).alias("u_amt"), F.randn(seed + 2).alias("z"),
        F.floor(F.rand(seed + 3) * len(CATEGORIES)).cast("int").alias("cat_i"),
        F.rand(seed + 4).alias("u_fraud"),
    )
    # the n_fraud lines with the smallest seeded draw are fraud
    fraud_cut = base.orderBy("u_fraud", "row_no").limit(n_fraud).select("row_no", F.lit(1).alias("_f"))
    timed = running_totals(base, [], "row_no", ["gap"])
    rows = timed.join(fraud_cut, "row_no", "left").select(
        "*", F.timestamp_add("SECOND", F.col("gap_cum"), F.lit(START.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")).alias("trans_date_trans_time")
    )
    lines = _raw_columns(rows, n_cards)
    edges = _edge_rows(lines, n_rows)
    return lines.unionByName(edges)


def _raw_columns(rows: DataFrame, n_cards: int) -> DataFrame:
    cc = F.lit(4_000_000_000_000) + F.col("card_idx") * 7919
    is_fraud = F.coalesce(F.col("_f"), F.lit(0)).cast("long")
    amt = F.when(is_fraud == 1, F.round(300 + F.col("u_amt") * 900, 2)).otherwise(
        F.round(F.exp(F.lit(3.0) + F.col("z")) + 1, 2)
    )
    zip_code = F.when(F.col("card_idx") % 3 == 0, F.format_string("%04d", 1000 + F.col("card_idx")))\
        .otherwise(F.format_string("%05d", 10000 + F.col("card_idx")))
    return rows.select(
        "row_no", "trans_date_trans_time", cc.cast("long").alias("cc_num"),
        F.element_at(F.array(*[F.lit(c) for c in CATEGORIES]), F.col("cat_i") + 1).alias("category"),
        amt.alias("amt"),
        F.sha2(F.concat_ws(":", F.lit("synthetic"), F.col("row_no").cast("string")), 256).substr(1, 32).alias("trans_num"),
        is_fraud.alias("is_fraud"),
        zip_code.alias("zip"),
    )


def _edge_rows(lines: DataFrame, n_rows: int) -> DataFrame:
    """Copies of the first line shifted by 0 s (x3), 1 h (x3), 24 h (x2) and 7 d (x1)."""
    first = lines.where(F.col("row_no") == 0)
    shifts = F.array(*[F.lit(s) for s in EDGE_SHIFTS_S])
    return first.select("*", F.posexplode(shifts).alias("k", "shift")).select(
        (F.lit(n_rows) + F.col("k")).cast("long").alias("row_no"),
        F.timestamp_add("SECOND", F.col("shift"), F.col("trans_date_trans_time")).alias("trans_date_trans_time"),
        "cc_num", "category", "amt",
        F.sha2(F.concat_ws(":", F.lit("edge"), F.col("k").cast("string")), 256).substr(1, 32).alias("trans_num"),
        F.lit(0).cast("long").alias("is_fraud"), "zip",
    )
