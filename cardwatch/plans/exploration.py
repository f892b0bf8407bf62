"""Exploratory statistics of fraud on the training period, and small lookup jobs.

Rates are one aggregation each; medians and decile edges are exact order
statistics by rank (see :mod:`cardwatch.operators.quantiles`); fixed band and
bin tables are literal rows, left-joined so empty bands still appear.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.functions import scalars as S
from cardwatch.operators.quantiles import approx_quantiles, exact_quantiles
from cardwatch.operators.sampling import sample_per_group
from cardwatch.plans.features import FEATURES_SQL, static_rows, with_split
from cardwatch.session import materialize, run_dir
from cardwatch.sources.load import TRANSACTIONS_SQL, transactions
from cardwatch.sources.tables import read_table

# Right-closed amount bands: (0,10], (10,50], ..., (1500, inf).
AMOUNT_BAND_EDGES = [0, 10, 50, 100, 200, 300, 500, 800, 1000, 1500, math.inf]
LOG_BINS = 69
LOG_MAX_AMOUNT = 30_000.0


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows of the train split (row features suffice for every job here)."""
    return with_split(static_rows(spark, data_dir)).where(F.col("split") == "train")


def rate_by(rows: DataFrame, key: str) -> DataFrame:
    """Transactions, fraud, rate and lift against the overall rate, per key value."""
    per = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if(F.col("is_fraud") == 1).alias("fraud")
    )
    overall = rows.agg((F.count_if(F.col("is_fraud") == 1) / F.count(F.lit(1))).alias("_overall"))
    return per.crossJoin(overall).select(
        key, "transactions", "fraud",
        (F.col("fraud") / F.col("transactions")).alias("fraud_rate"),
        F.when(F.col("_overall") > 0, (F.col("fraud") / F.col("transactions")) / F.col("_overall")).alias("lift"),
    )


def rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate and lift per hour of day on the training period."""
    return rate_by(train_rows(spark, data_dir), "hour")


def rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate and lift per merchant category on the training period."""
    return rate_by(train_rows(spark, data_dir), "category")


def class_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate, one-in-N and accuracy of never flagging on the training period."""
    agg = train_rows(spark, data_dir).agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if(F.col("is_fraud") == 1).alias("fraud")
    )
    return agg.select(
        "transactions", "fraud",
        (F.col("fraud") / F.col("transactions")).alias("fraud_rate"),
        F.when(F.col("fraud") > 0, F.col("transactions") / F.col("fraud")).alias("one_in_n"),
        (1 - F.col("fraud") / F.col("transactions")).alias("never_flag_accuracy"),
    )


def night_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of transactions and of fraud at night (22:00 to 05:59) on the training period."""
    night = F.col("is_night") == 1
    fraud = F.col("is_fraud") == 1
    agg = train_rows(spark, data_dir).agg(
        F.count_if(night).alias("night_transactions"),
        F.count_if(night & fraud).alias("night_fraud"),
        F.count(F.lit(1)).alias("_all"),
        F.count_if(fraud).alias("_fraud"),
    )
    return agg.select(
        "night_transactions", "night_fraud",
        (F.col("night_transactions") / F.col("_all")).alias("share_of_transactions"),
        F.when(F.col("_fraud") > 0, F.col("night_fraud") / F.col("_fraud")).alias("share_of_fraud"),
    )


def median_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median amount per class (mean of the two middle values for an even count)."""
    q = exact_quantiles(train_rows(spark, data_dir), ["is_fraud"], "amt", [0.5])
    return q.select("is_fraud", F.col("n").alias("rows"), F.col("q").alias("median_amt"))


def median_by_class_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median per class (rank error at most n / 10,000), an actual amount value."""
    q = approx_quantiles(train_rows(spark, data_dir), ["is_fraud"], "amt", [0.5])
    return q.select("is_fraud", F.col("n").alias("rows"), F.col("q")[0].alias("median_amt"))


def _bands(spark: SparkSession) -> DataFrame:
    rows = [(float(lo), float(hi)) for lo, hi in zip(AMOUNT_BAND_EDGES[:-1], AMOUNT_BAND_EDGES[1:])]
    return spark.createDataFrame(rows, "band_lo double, band_hi double")


def rate_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per right-closed amount band; all ten bands listed."""
    edges = AMOUNT_BAND_EDGES
    # right-closed: amt in (lo, hi]
    cases = None
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = (F.col("amt") > lo) & (F.col("amt") <= hi) if not math.isinf(hi) else (F.col("amt") > lo)
        cases = F.when(cond, F.lit(float(lo))) if cases is None else cases.when(cond, F.lit(float(lo)))
    counts = (
        train_rows(spark, data_dir)
        .select(cases.alias("band_lo"), "is_fraud")
        .where(F.col("band_lo").isNotNull())
        .groupBy("band_lo")
        .agg(F.count(F.lit(1)).alias("transactions"), F.count_if(F.col("is_fraud") == 1).alias("fraud"))
    )
    return _bands(spark).join(counts, "band_lo", "left").select(
        "band_lo", "band_hi",
        F.coalesce("transactions", F.lit(0)).alias("transactions"),
        F.coalesce("fraud", F.lit(0)).alias("fraud"),
        F.when(F.col("transactions") > 0, F.col("fraud") / F.col("transactions")).alias("fraud_rate"),
    )


def rate_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per decile of merchant distance; edges are exact interpolated quantiles.

    The eleven edges are computed first and used as literals (decile d holds
    (q_(d-1), q_d], decile 1 also q_0); coinciding edges fail the job.
    """
    rows = materialize(
        spark, train_rows(spark, data_dir).where(F.col("distance_km").isNotNull()).select("distance_km", "is_fraud"),
        "decile_rows",
    )
    probs = [i / 10 for i in range(11)]
    q = exact_quantiles(rows.withColumn("_g", F.lit(0)), ["_g"], "distance_km", probs)
    edges = [r["q"] for r in q.orderBy("p").select("q").collect()]
    if len(edges) != 11:
        return spark.createDataFrame([], "decile int, edge_lo double, edge_hi double, transactions bigint, fraud bigint, fraud_rate double")
    if len(set(edges)) != len(edges):
        raise ValueError(f"decile edges coincide: {edges}")
    dec = None
    for d in range(1, 11):
        lo, hi = edges[d - 1], edges[d]
        cond = (F.col("distance_km") <= hi) & ((F.col("distance_km") > lo) if d > 1 else F.lit(True))
        dec = F.when(cond, F.lit(d)) if dec is None else dec.when(cond, F.lit(d))
    counts = rows.select(dec.alias("decile"), "is_fraud").groupBy("decile").agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if(F.col("is_fraud") == 1).alias("fraud")
    )
    bounds = spark.createDataFrame([(d, edges[d - 1], edges[d]) for d in range(1, 11)], "decile int, edge_lo double, edge_hi double")
    return bounds.join(counts, "decile", "left").select(
        "decile", "edge_lo", "edge_hi",
        F.coalesce("transactions", F.lit(0)).alias("transactions"),
        F.coalesce("fraud", F.lit(0)).alias("fraud"),
        F.when(F.col("transactions") > 0, F.col("fraud") / F.col("transactions")).alias("fraud_rate"),
    )


def _log_edge(k) -> F.Column:
    return F.pow(F.lit(10.0), k * F.log10(F.lit(LOG_MAX_AMOUNT)) / F.lit(float(LOG_BINS)))


def log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class share of rows in 69 log-spaced amount bins over [1, 30000]."""
    rows = train_rows(spark, data_dir).select("is_fraud", "amt")
    guess = F.floor(F.log10("amt") * F.lit(float(LOG_BINS)) / F.log10(F.lit(LOG_MAX_AMOUNT))).cast("int")
    fixed = (
        F.when(F.col("amt") == LOG_MAX_AMOUNT, F.lit(LOG_BINS - 1))
        .when(F.col("amt") < _log_edge(F.col("_g")), F.col("_g") - 1)
        .when(F.col("amt") >= _log_edge(F.col("_g") + 1), F.col("_g") + 1)
        .otherwise(F.col("_g"))
    )
    binned = (
        rows.where((F.col("amt") >= 1) & (F.col("amt") <= LOG_MAX_AMOUNT))
        .withColumn("_g", guess)
        .select("is_fraud", fixed.alias("bin"))
    )
    counts = binned.groupBy("is_fraud", "bin").agg(F.count(F.lit(1)).alias("count"))
    totals = rows.groupBy("is_fraud").agg(F.count(F.lit(1)).alias("_total"))
    bins = spark.range(LOG_BINS).select(F.col("id").cast("int").alias("bin"))
    grid = totals.crossJoin(bins)  # classes present x 69 fixed bins
    return grid.join(counts, ["is_fraud", "bin"], "left").select(
        "is_fraud", "bin",
        _log_edge(F.col("bin")).alias("bin_lo"),
        _log_edge(F.col("bin") + 1).alias("bin_hi"),
        F.coalesce("count", F.lit(0)).alias("count"),
        (F.coalesce("count", F.lit(0)) / F.col("_total")).alias("share"),
    )


def monthly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly fraud rate over the whole period."""
    return (
        static_rows(spark, data_dir)
        .groupBy(S.month_key("trans_ts").alias("month"))
        .agg(F.count(F.lit(1)).alias("transactions"), F.count_if(F.col("is_fraud") == 1).alias("fraud"))
        .withColumn("fraud_rate", F.col("fraud") / F.col("transactions"))
    )


def burst_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fraud clusters on cards: affected cards and fraud per affected card."""
    per_card = train_rows(spark, data_dir).groupBy("cc_num").agg(F.count_if(F.col("is_fraud") == 1).alias("f"))
    affected = per_card.where(F.col("f") >= 1).withColumn("_g", F.lit(0))
    med = exact_quantiles(affected, ["_g"], "f", [0.5]).select("_g", F.col("q").alias("median_per_card"))
    summary = per_card.agg(
        F.count(F.lit(1)).alias("cards"),
        F.count_if(F.col("f") >= 1).alias("affected_cards"),
        F.min(F.when(F.col("f") >= 1, F.col("f"))).alias("min_per_card"),
        F.max(F.when(F.col("f") >= 1, F.col("f"))).alias("max_per_card"),
    ).withColumn("_g", F.lit(0))
    return summary.join(med, "_g", "left").select(
        "cards", "affected_cards", F.col("median_per_card").cast("double"), "min_per_card", "max_per_card"
    )


def category_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable name per category in use, the code itself when unnamed."""
    names = read_table(spark, data_dir, "category_names").select("category", "display_name")
    used = transactions(spark, data_dir).groupBy("category").agg(F.count(F.lit(1)).alias("transactions"))
    return used.join(names, "category", "left").select(
        "category", F.coalesce("display_name", "category").alias("display_name"), "transactions"
    )


def masked_card_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards with only their last four digits shown, and their activity totals."""
    per = transactions(spark, data_dir).groupBy("cc_num").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud"),
        F.min("trans_ts").alias("first_ts"),
        F.max("trans_ts").alias("last_ts"),
    )
    return per.select(
        "cc_num",
        F.substring(F.col("cc_num").cast("string"), -4, 4).alias("last4"),
        S.masked_card("cc_num").alias("card_label"),
        "transactions", "fraud", "first_ts", "last_ts",
    )


FIRST_AFTER_COLUMNS = [
    "cc_num", "trans_num", "trans_ts", "amt", "category", "dob", "city_pop", "lat", "long",
    "merch_lat", "merch_long", "is_fraud",
]


def first_after_snapshot_of(txns: DataFrame) -> DataFrame:
    """Each card's first test transaction by (trans_ts, trans_num).

    A min-by aggregate with a map-side combine: a card with many test rows is
    reduced on every executor before the exchange.
    """
    test = txns.where(F.col("source") == "test")
    rest = [c for c in FIRST_AFTER_COLUMNS if c not in ("cc_num", "trans_ts", "trans_num")]
    first = test.groupBy("cc_num").agg(F.min(F.struct("trans_ts", "trans_num", *rest)).alias("_f"))
    return first.select("cc_num", *[F.col(f"_f.{c}").alias(c) for c in FIRST_AFTER_COLUMNS if c != "cc_num"])


def first_after_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card's first test transaction (its history is exactly the train snapshot)."""
    return first_after_snapshot_of(transactions(spark, data_dir)).select(*FIRST_AFTER_COLUMNS)


def demo_by_label(spark: SparkSession, data_dir: str, label: str = "fraud", n: int = 5000) -> DataFrame:
    """Demo rows of one label ('all', 'fraud', 'legit'), at most clamp(n, 1, 1000) rows in time order."""
    demo = first_after_snapshot(spark, data_dir)
    if label == "fraud":
        demo = demo.where(F.col("is_fraud") == 1)
    elif label == "legit":
        demo = demo.where(F.col("is_fraud") == 0)
    elif label != "all":
        raise ValueError(f"unknown label {label!r}; use all, fraud or legit")
    limit = max(1, min(int(n), 1000))
    return demo.orderBy("trans_ts", "trans_num").limit(limit).select(
        "trans_num", "cc_num", "trans_ts", "amt", "category", "is_fraud"
    )


REPLAY_COLUMNS = [
    "trans_num", "cc_num", "trans_ts", "amt", "category", "dob", "city_pop", "lat", "long",
    "merch_lat", "merch_long", "is_fraud",
]


def replay_rows_of(txns: DataFrame, start: str = "2020-09-01 00:00:00", limit: int = 6000) -> DataFrame:
    """Labelled test rows from ``start`` in (trans_ts, trans_num) order, first ``limit``, numbered.

    ``orderBy().limit()`` is a top-k per partition then a bounded merge.
    """
    picked = (
        txns.where((F.col("source") == "test") & (F.col("trans_ts") >= F.lit(start).cast("timestamp_ntz")))
        .select(*REPLAY_COLUMNS)
        .orderBy("trans_ts", "trans_num")
        .limit(limit)
    )
    w = Window.orderBy("trans_ts", "trans_num")  # over at most `limit` rows
    return picked.select(F.row_number().over(w).cast("int").alias("position"), *REPLAY_COLUMNS)


def replay_rows(spark: SparkSession, data_dir: str, start: str = "2020-09-01 00:00:00",
                limit: int = 6000) -> DataFrame:
    """Replay rows, written in position order as files a file stream source can replay."""
    rows = replay_rows_of(transactions(spark, data_dir), start, limit)
    out = run_dir(spark, "replay")
    parts = max(1, -(-limit // 100_000))
    rows.repartitionByRange(parts, "position").sortWithinPartitions("position").write.parquet(out)
    return spark.read.parquet(out).orderBy("position")


def stratified_sample(spark: SparkSession, data_dir: str, n: int = 20_000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) test rows per month, chosen by a seeded hash of the id."""
    test = with_split(static_rows(spark, data_dir)).where(F.col("split") == "test")
    rows = test.select(S.month_key("trans_ts").alias("month"), "trans_num")
    return sample_per_group(rows, ["month"], "trans_num", n, seed)


# ------------------------------------------------------------ SQL statements

_TRAIN_SQL = FEATURES_SQL + """,
train AS (
    SELECT * FROM feats
    WHERE source <> 'test' AND trans_ts < TIMESTAMP '2020-04-22 00:00:00'
)
"""

RATE_BY_HOUR_SQL = _TRAIN_SQL + """
SELECT hour, count(*) AS transactions, count_if(is_fraud = 1) AS fraud,
       count_if(is_fraud = 1) / count(*) AS fraud_rate,
       (count_if(is_fraud = 1) / count(*)) / nullif((SELECT count_if(is_fraud = 1) / count(*) FROM train), 0) AS lift
FROM train GROUP BY hour
"""

RATE_BY_CATEGORY_SQL = _TRAIN_SQL + """
SELECT category, count(*) AS transactions, count_if(is_fraud = 1) AS fraud,
       count_if(is_fraud = 1) / count(*) AS fraud_rate,
       (count_if(is_fraud = 1) / count(*)) / nullif((SELECT count_if(is_fraud = 1) / count(*) FROM train), 0) AS lift
FROM train GROUP BY category
"""

CLASS_IMBALANCE_SQL = _TRAIN_SQL + """
SELECT count(*) AS transactions, count_if(is_fraud = 1) AS fraud, count_if(is_fraud = 1) / count(*) AS fraud_rate,
       count(*) / nullif(count_if(is_fraud = 1), 0) AS one_in_n, 1 - count_if(is_fraud = 1) / count(*) AS never_flag_accuracy
FROM train
"""

NIGHT_SHARE_SQL = _TRAIN_SQL + """
SELECT count_if(is_night = 1) AS night_transactions, count_if(is_night = 1 AND is_fraud = 1) AS night_fraud,
       count_if(is_night = 1) / count(*) AS share_of_transactions,
       count_if(is_night = 1 AND is_fraud = 1) / nullif(count_if(is_fraud = 1), 0) AS share_of_fraud
FROM train
"""

MEDIAN_BY_CLASS_SQL = _TRAIN_SQL + """
SELECT is_fraud, count(*) AS rows, quantile_cont(amt, 0.5) AS median_amt FROM train GROUP BY is_fraud
"""

RATE_BY_BAND_SQL = _TRAIN_SQL + """,
bands AS (SELECT * FROM (VALUES (0.0, 10.0), (10.0, 50.0), (50.0, 100.0), (100.0, 200.0), (200.0, 300.0),
          (300.0, 500.0), (500.0, 800.0), (800.0, 1000.0), (1000.0, 1500.0), (1500.0, CAST('infinity' AS DOUBLE)))
          AS b(band_lo, band_hi))
SELECT band_lo, band_hi, count(t.amt) AS transactions, count_if(t.is_fraud = 1) AS fraud,
       count_if(t.is_fraud = 1) / nullif(count(t.amt), 0) AS fraud_rate
FROM bands LEFT JOIN train t ON t.amt > band_lo AND t.amt <= band_hi
GROUP BY band_lo, band_hi
"""

RATE_BY_DECILE_SQL = _TRAIN_SQL + """,
d AS (SELECT distance_km AS x, is_fraud FROM train WHERE distance_km IS NOT NULL),
e AS (SELECT quantile_cont(x, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS q FROM d),
b AS (SELECT i AS decile, q[i] AS edge_lo, q[i + 1] AS edge_hi FROM e, range(1, 11) r(i))
SELECT CAST(decile AS INTEGER) AS decile, edge_lo, edge_hi, count(d.x) AS transactions,
       count_if(d.is_fraud = 1) AS fraud, count_if(d.is_fraud = 1) / nullif(count(d.x), 0) AS fraud_rate
FROM b LEFT JOIN d ON d.x <= edge_hi AND (d.x > edge_lo OR (decile = 1 AND d.x >= edge_lo))
GROUP BY decile, edge_lo, edge_hi
"""

LOG_HISTOGRAM_SQL = _TRAIN_SQL + """,
bins AS (SELECT CAST(k AS INTEGER) AS bin, pow(10.0, k * log10(30000.0) / 69) AS bin_lo,
                pow(10.0, (k + 1) * log10(30000.0) / 69) AS bin_hi FROM range(0, 69) r(k)),
classes AS (SELECT is_fraud, count(*) AS total FROM train GROUP BY is_fraud)
SELECT c.is_fraud, b.bin, b.bin_lo, b.bin_hi, count(t.amt) AS count, count(t.amt) / c.total AS share
FROM classes c CROSS JOIN bins b
LEFT JOIN train t ON t.is_fraud = c.is_fraud AND t.amt >= b.bin_lo
     AND (t.amt < b.bin_hi OR (b.bin = 68 AND t.amt <= 30000))
GROUP BY c.is_fraud, b.bin, b.bin_lo, b.bin_hi, c.total
"""

MONTHLY_RATE_SQL = FEATURES_SQL + """
SELECT strftime(trans_ts, '%Y-%m') AS month, count(*) AS transactions, count_if(is_fraud = 1) AS fraud,
       count_if(is_fraud = 1) / count(*) AS fraud_rate
FROM feats GROUP BY 1
"""

BURST_STATS_SQL = _TRAIN_SQL + """,
c AS (SELECT cc_num, count_if(is_fraud = 1) AS f FROM train GROUP BY cc_num)
SELECT count(*) AS cards, count_if(f >= 1) AS affected_cards,
       quantile_cont(f, 0.5) FILTER (WHERE f >= 1) AS median_per_card,
       min(f) FILTER (WHERE f >= 1) AS min_per_card, max(f) FILTER (WHERE f >= 1) AS max_per_card
FROM c
"""

CATEGORY_LABELS_SQL = f"""
WITH {TRANSACTIONS_SQL}
SELECT t.category, coalesce(n.display_name, t.category) AS display_name, count(*) AS transactions
FROM transactions t LEFT JOIN category_names n ON n.category = t.category
GROUP BY t.category, n.display_name
"""

FIRST_AFTER_SNAPSHOT_SQL = f"""
WITH {TRANSACTIONS_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY cc_num ORDER BY trans_ts, trans_num) AS k
      FROM transactions WHERE source = 'test')
SELECT cc_num, trans_num, trans_ts, amt, category, dob, city_pop, lat, long, merch_lat, merch_long, is_fraud
FROM r WHERE k = 1
"""

REPLAY_ROWS_SQL = f"""
WITH {TRANSACTIONS_SQL}
SELECT CAST(row_number() OVER (ORDER BY trans_ts, trans_num) AS INTEGER) AS position,
       trans_num, cc_num, trans_ts, amt, category, dob, city_pop, lat, long, merch_lat, merch_long, is_fraud
FROM transactions WHERE source = 'test' AND trans_ts >= TIMESTAMP '2020-09-01 00:00:00'
ORDER BY trans_ts, trans_num LIMIT 6000
"""

DEMO_BY_LABEL_SQL = f"""
WITH {TRANSACTIONS_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY cc_num ORDER BY trans_ts, trans_num) AS k
      FROM transactions WHERE source = 'test')
SELECT trans_num, cc_num, trans_ts, amt, category, is_fraud FROM r
WHERE k = 1 AND is_fraud = 1 ORDER BY trans_ts, trans_num LIMIT 1000
"""

MASKED_CARD_LABELS_SQL = f"""
WITH {TRANSACTIONS_SQL}
SELECT cc_num, right(CAST(cc_num AS VARCHAR), 4) AS last4,
       'card ending ' || right(CAST(cc_num AS VARCHAR), 4) AS card_label,
       count(*) AS transactions, count_if(is_fraud = 1) AS fraud, min(trans_ts) AS first_ts, max(trans_ts) AS last_ts
FROM transactions GROUP BY cc_num
"""
