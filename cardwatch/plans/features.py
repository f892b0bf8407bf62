"""Behavioural features per transaction, and the jobs built directly on them.

The feature table has one row per loaded transaction (train and test together:
a test transaction legitimately sees its card's earlier train history).  A
history value never uses the row itself, any row of the same instant, or any
label; names, street and gender never feed a feature.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions import scalars as S
from cardwatch.operators.history import card_history
from cardwatch.session import materialize, run_dir, shared_root
from cardwatch.sources.storage import exists, fingerprint, read_text, write_text
from cardwatch.sources.load import TRANSACTIONS_SQL, transactions
from cardwatch.sources.tables import read_table, table_path

ID_COLUMNS = ["trans_num", "cc_num", "trans_ts", "source", "is_fraud", "gender"]
STATIC_COLUMNS = [
    "amt", "log_amt", "category", "hour", "day_of_week", "is_night", "age_at_txn",
    "log_city_pop", "distance_km",
]
WINDOW_COLUMNS = [
    "card_txn_count_1h", "card_txn_count_24h", "card_txn_count_7d", "card_amt_sum_24h",
    "card_avg_amt_prior", "amt_to_card_avg_ratio", "secs_since_last_txn",
    "is_new_category_for_card", "card_txn_number",
]
# What else a feature row needs of its transaction, besides id, card, amount and category.
CARRIED = ["trans_ts", "source", "is_fraud", "gender", "dob", "city_pop", "lat", "long", "merch_lat", "merch_long"]
FEATURE_TABLE_COLUMNS = ID_COLUMNS + STATIC_COLUMNS + WINDOW_COLUMNS
# The 18 model inputs: nine static and nine history features.
MODEL_FEATURES = STATIC_COLUMNS + WINDOW_COLUMNS
CATEGORICAL_FEATURES = ["category"]
NUMERIC_FEATURES = [c for c in MODEL_FEATURES if c not in CATEGORICAL_FEATURES]

# Column roles of the raw data: personal data and protected attributes never feed a model.
PII_COLUMNS = ["first", "last", "street", "cc_num", "trans_num"]
PROTECTED_COLUMNS = ["gender", "dob"]

TRAIN_END = dt.date(2020, 4, 21)
VALIDATION_END = dt.date(2020, 6, 21)
SPLITS = ["train", "validation", "test"]


def static_feature_columns(ts="trans_ts") -> list[F.Column]:
    """The nine features computed from a transaction row alone, in table order."""
    hour = F.hour(S.col(ts))
    return [
        F.col("amt"),
        S.log1p("amt").alias("log_amt"),
        F.col("category"),
        hour.cast("tinyint").alias("hour"),
        S.iso_day_of_week(ts).cast("tinyint").alias("day_of_week"),
        S.is_night(hour).cast("tinyint").alias("is_night"),
        S.age_in_years(F.to_date(S.col(ts)), "dob").cast("smallint").alias("age_at_txn"),
        S.log1p(F.col("city_pop").cast("double")).alias("log_city_pop"),
        S.haversine_km("lat", "long", "merch_lat", "merch_long").alias("distance_km"),
    ]


def features_from_transactions(txns: DataFrame, chunk_days: int = 7) -> DataFrame:
    """The 24-column feature table from a transactions relation."""
    hist = card_history(
        txns,
        carry=CARRIED,
        chunk_days=chunk_days,
    )
    return hist.select(
        *ID_COLUMNS,
        *static_feature_columns(),
        "card_txn_count_1h", "card_txn_count_24h", "card_txn_count_7d", "card_amt_sum_24h",
        "card_avg_amt_prior", "amt_to_card_avg_ratio", "secs_since_last_txn",
        (F.col("category_txns_prior") == 0).cast("tinyint").alias("is_new_category_for_card"),
        F.col("card_txn_number"),
    )


def prepare_features(df: DataFrame) -> DataFrame:
    """The 18 model inputs in canonical order: category as text, every other feature as double.

    A missing feature column is an error, never a silent NULL.
    """
    missing = [c for c in MODEL_FEATURES if c not in df.columns]
    if missing:
        raise ValueError(f"missing model feature columns: {missing}")
    return df.select(*[F.col(c).cast("string" if c in CATEGORICAL_FEATURES else "double").alias(c)
                       for c in MODEL_FEATURES])


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazy plan of the feature table over the raw tables in ``data_dir``."""
    return features_from_transactions(transactions(spark, data_dir))


def static_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature-table rows with the id columns and the nine row features only.

    The same rows and values as :func:`features` for those columns, without the
    card-history plan: jobs that never read a history column use this.
    """
    return transactions(spark, data_dir).select(*ID_COLUMNS, *static_feature_columns())


def with_split(feats: DataFrame, train_end: dt.date = TRAIN_END, validation_end: dt.date = VALIDATION_END) -> DataFrame:
    """Add ``split``: test by source first, else train / validation by inclusive cut-off days.

    A non-test row after the validation cut-off fails the job.
    """
    train_cut = F.lit(train_end + dt.timedelta(days=1)).cast("timestamp_ntz")
    val_cut = F.lit(validation_end + dt.timedelta(days=1)).cast("timestamp_ntz")
    split = (
        F.when(F.col("source") == "test", F.lit("test"))
        .when(F.col("trans_ts") < train_cut, F.lit("train"))
        .when(F.col("trans_ts") < val_cut, F.lit("validation"))
        .otherwise(F.raise_error(F.concat(F.lit("row without a split: "), F.col("trans_num"))).cast("string"))
    )
    return feats.withColumn("split", split)


# ---------------------------------------------------------------- queries


def _table_of(spark: SparkSession, data_dir: str) -> str:
    """File that names the feature table of the transactions as they are now."""
    return os.path.join(shared_root(spark), "cardwatch", "feature_tables", fingerprint(spark, table_path(data_dir, "card_txns")))


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship job: materialise the feature table and its time-ordered export.

    Each run writes to a new folder, and other jobs read the table only once its key is known to be
    unique.  The table is laid out by split and month and sorted by id inside; the export
    is a total order on (trans_ts, trans_num) by a range-partitioned sort.
    """
    out = run_dir(spark, "features")
    place = ["split", "month"]
    used = transactions(spark, data_dir).select(*dict.fromkeys(["trans_num", "cc_num", "amt", "category", *CARRIED]))
    rows = with_split(features_from_transactions(materialize(spark, used, "feature_rows"))).withColumn("month", F.date_format("trans_ts", "yyyy-MM"))
    rows = rows.hint("rebalance", *place).sortWithinPartitions(*place, "trans_num")
    rows.write.option("compression", "zstd").partitionBy(*place).parquet(os.path.join(out, "table"))
    table = spark.read.parquet(os.path.join(out, "table"))
    dup = table.groupBy("trans_num").count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise AssertionError(f"trans_num not unique in feature table: {dup[0]['trans_num']}")
    write_text(spark, _table_of(spark, data_dir), os.path.join(out, "table"))
    (
        table.select(*FEATURE_TABLE_COLUMNS)
        .orderBy("trans_ts", "trans_num")
        .write.option("compression", "zstd")
        .parquet(os.path.join(out, "export"))
    )
    return table.select(*FEATURE_TABLE_COLUMNS)


def stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with each row's split and month, as built last for these transactions.

    It is built if there is none, or if the transactions have changed since.  Filters on split and
    month choose folders, and a filter on the id reads a page or so of each file.
    """
    table = _table_of(spark, data_dir)
    if not exists(spark, table):
        build_features(spark, data_dir)
    return spark.read.parquet(read_text(spark, table))


def static_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine row-only features per loaded transaction."""
    return transactions(spark, data_dir).select("trans_num", *static_feature_columns())


def card_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card history over strictly earlier transactions per loaded transaction."""
    hist = card_history(transactions(spark, data_dir), carry=["trans_ts"])
    return hist.select(
        "trans_num", "card_txn_count_1h", "card_txn_count_24h", "card_txn_count_7d",
        "card_amt_sum_24h", "card_txn_number", "card_avg_amt_prior", "amt_to_card_avg_ratio",
        "secs_since_last_txn",
    )


def busy_card_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card history where one card makes a third of all transactions (``busy_card_txns``)."""
    txns = read_table(spark, data_dir, "busy_card_txns").withColumn("trans_ts", F.col("trans_ts").cast("timestamp_ntz"))
    hist = card_history(txns, carry=["trans_ts"], row_id="txn_id")
    return hist.select(
        "txn_id", *[F.col(f"card_txn_count_{w}").cast("long").alias(f"card_txn_count_{w}") for w in ("1h", "24h", "7d")],
        "card_amt_sum_24h", F.col("card_txn_number").cast("long").alias("card_txn_number"), "card_avg_amt_prior",
        "amt_to_card_avg_ratio", "secs_since_last_txn",
        (F.col("category_txns_prior") == 0).cast("tinyint").alias("is_new_category_for_card"),
    )


def new_category_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a transaction is its card's first in its exact category text."""
    hist = card_history(transactions(spark, data_dir), carry=["trans_ts"])
    return hist.select(
        "trans_num",
        "category_txns_prior",
        (F.col("category_txns_prior") == 0).cast("tinyint").alias("is_new_category_for_card"),
    )


def prev_txn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time of the card's latest strictly earlier transaction (as-of, ties excluded)."""
    hist = card_history(transactions(spark, data_dir), carry=["trans_ts"])
    return hist.select("trans_num", "cc_num", "trans_ts", S.from_epoch_micros("prev_us").alias("prev_ts"))


GAPS_S = [0, 3_600, 86_400, 604_800]  # same second, 1 h, 24 h, 7 d


def gap_pairs_of(txns: DataFrame) -> DataFrame:
    """Ordered pairs (a, b) on one card with ts(b) - ts(a) exactly one of :data:`GAPS_S`.

    An equi-join on (card, exact target time): each row asks for the four times
    it could pair with, so only real pairs are ever produced.
    """
    a = txns.select(
        F.col("cc_num"),
        F.col("trans_num").alias("trans_num_a"),
        F.explode(F.array(*[F.lit(g).cast("long") for g in GAPS_S])).alias("gap_s"),
        S.epoch_micros("trans_ts").alias("_us_a"),
    ).withColumn("_target", F.col("_us_a") + F.col("gap_s") * S.MICROS)
    b = txns.select(
        F.col("cc_num"), F.col("trans_num").alias("trans_num_b"), S.epoch_micros("trans_ts").alias("_target")
    )
    return (
        a.join(b, ["cc_num", "_target"])
        .where(F.col("trans_num_a") != F.col("trans_num_b"))
        .select("cc_num", "trans_num_a", "trans_num_b", "gap_s")
    )


def gap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window-edge pairs of the loaded transactions."""
    return gap_pairs_of(transactions(spark, data_dir))


def assign_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split label of every feature row."""
    return with_split(features(spark, data_dir)).select("trans_num", "trans_ts", "source", "split")


def split_summary_of(split_rows: DataFrame) -> DataFrame:
    """Rows, fraud, rate and legit-per-fraud weight (null without fraud) per split."""
    agg = split_rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud"),
    )
    return agg.select(
        "split", "rows", "fraud", (F.col("fraud") / F.col("rows")).alias("fraud_rate"),
        F.try_divide(F.col("rows") - F.col("fraud"), F.col("fraud")).alias("legit_per_fraud"),
    )


def split_summary(spark: SparkSession, data_dir: str, gate: bool = False) -> DataFrame:
    """Counts and class balance per split.

    As a ``gate`` before training, the job fails once the counts are written when train or validation rows hold no fraud.
    """
    summary = materialize(spark, split_summary_of(with_split(static_rows(spark, data_dir))), "split_summary")
    if gate:
        with_fraud = {r["split"] for r in summary.where("fraud > 0").select("split").collect()}
        if missing := {"train", "validation"} - with_fraud:
            raise ValueError(f"splits without fraud: {sorted(missing)}")
    return summary


def find_transaction(spark: SparkSession, data_dir: str, trans_num: str | None = None) -> DataFrame:
    """Point lookup of one feature row by exact id; an unknown id raises ``LookupError``.

    The lookup reads the stored feature table, so the id filter reaches
    the Parquet scan.  Without an id, the smallest id of the table is looked up.
    """
    feats = stored_features(spark, data_dir)
    if trans_num is None:
        trans_num = feats.agg(F.min("trans_num")).first()[0]
    hit = feats.where(F.col("trans_num") == F.lit(trans_num)).select(
        "trans_num", "cc_num", "trans_ts", "source", "is_fraud", "amt", "category",
        "card_txn_count_24h", "card_avg_amt_prior", "secs_since_last_txn",
    )
    rows = hit.collect()
    if len(rows) != 1:
        raise LookupError(f"transaction not found: {trans_num!r}")
    return spark.createDataFrame(rows, hit.schema)


# ------------------------------------------------------------ SQL statements
# The feature table in DuckDB's SQL.  Each transaction is joined with all earlier ones of
# its card and these are counted, which is slow on large tables but plainly the definition.
FEATURES_SQL = f"""
WITH {TRANSACTIONS_SQL},
pasts AS (
    SELECT now.trans_num AS id, past.amt AS spent, past.trans_ts AS past_ts,
        epoch(now.trans_ts) - epoch(past.trans_ts) AS ago, past.category = now.category AS alike
    FROM transactions now JOIN transactions past ON past.cc_num = now.cc_num AND past.trans_ts < now.trans_ts
),
summaries AS (
    SELECT id, count(*) AS n, avg(spent) AS mean, max(past_ts) AS latest, min(ago) AS gap, count_if(alike) AS n_alike,
        count_if(ago <= 3600) AS n_hour, count_if(ago <= 86400) AS n_day, count_if(ago <= 604800) AS n_week,
        sum(spent) FILTER (ago <= 86400) AS spent_day
    FROM pasts GROUP BY id
),
feats AS (
    SELECT t.trans_num, t.cc_num, t.trans_ts, t.source, t.is_fraud, t.gender, t.amt, ln(1 + t.amt) AS log_amt, t.category,
        CAST(hour(t.trans_ts) AS TINYINT) AS hour, CAST(isodow(t.trans_ts) AS TINYINT) AS day_of_week,
        CAST(hour(t.trans_ts) NOT BETWEEN 6 AND 21 AS TINYINT) AS is_night,
        CAST(datesub('year', t.dob, CAST(t.trans_ts AS DATE)) AS SMALLINT) AS age_at_txn, ln(1 + t.city_pop) AS log_city_pop,
        12742 * asin(sqrt((1 - cos(radians(t.merch_lat - t.lat))) / 2
            + cos(radians(t.lat)) * cos(radians(t.merch_lat)) * (1 - cos(radians(t.merch_long - t.long))) / 2)) AS distance_km,
        CAST(coalesce(n_hour, 0) AS INTEGER) AS card_txn_count_1h, CAST(coalesce(n_day, 0) AS INTEGER) AS card_txn_count_24h,
        CAST(coalesce(n_week, 0) AS INTEGER) AS card_txn_count_7d, coalesce(spent_day, 0) AS card_amt_sum_24h,
        mean AS card_avg_amt_prior, t.amt / nullif(mean, 0) AS amt_to_card_avg_ratio, gap AS secs_since_last_txn,
        CAST(coalesce(n_alike, 0) = 0 AS TINYINT) AS is_new_category_for_card, CAST(coalesce(n, 0) AS INTEGER) AS card_txn_number,
        CAST(coalesce(n_alike, 0) AS INTEGER) AS category_txns_prior, latest AS prev_ts
    FROM transactions t LEFT JOIN summaries ON id = t.trans_num
)
"""

BUILD_FEATURES_SQL = FEATURES_SQL + """
SELECT * EXCLUDE (category_txns_prior, prev_ts) FROM feats
"""

STATIC_FEATURES_SQL = FEATURES_SQL + """
SELECT trans_num, amt, log_amt, category, hour, day_of_week, is_night, age_at_txn, log_city_pop, distance_km
FROM feats
"""

CARD_WINDOWS_SQL = FEATURES_SQL + """
SELECT trans_num, card_txn_count_1h, card_txn_count_24h, card_txn_count_7d, card_amt_sum_24h, card_txn_number,
       card_avg_amt_prior, amt_to_card_avg_ratio, secs_since_last_txn
FROM feats
"""

BUSY_CARD_WINDOWS_SQL = """
WITH pasts AS (
    SELECT now.txn_id, past.amt AS spent, epoch(now.trans_ts) - epoch(past.trans_ts) AS ago, past.category = now.category AS alike
    FROM busy_card_txns now JOIN busy_card_txns past ON past.cc_num = now.cc_num AND past.trans_ts < now.trans_ts
)
SELECT t.txn_id, count(*) FILTER (ago <= 3600) AS card_txn_count_1h, count(*) FILTER (ago <= 86400) AS card_txn_count_24h,
       count(*) FILTER (ago <= 604800) AS card_txn_count_7d, coalesce(sum(spent) FILTER (ago <= 86400), 0) AS card_amt_sum_24h,
       count(ago) AS card_txn_number, avg(spent) AS card_avg_amt_prior,
       any_value(t.amt) / nullif(avg(spent), 0) AS amt_to_card_avg_ratio, min(ago) AS secs_since_last_txn,
       CAST(count(*) FILTER (alike) = 0 AS TINYINT) AS is_new_category_for_card
FROM busy_card_txns t LEFT JOIN pasts USING (txn_id) GROUP BY t.txn_id
"""

NEW_CATEGORY_FLAG_SQL = FEATURES_SQL + """
SELECT trans_num, category_txns_prior, is_new_category_for_card FROM feats
"""

PREV_TXN_SQL = FEATURES_SQL + """
SELECT trans_num, cc_num, trans_ts, prev_ts FROM feats
"""

ASSIGN_SPLIT_SQL = FEATURES_SQL + """
SELECT trans_num, trans_ts, source,
       CASE WHEN source = 'test' THEN 'test'
            WHEN trans_ts < TIMESTAMP '2020-04-22 00:00:00' THEN 'train'
            WHEN trans_ts < TIMESTAMP '2020-06-22 00:00:00' THEN 'validation' END AS split
FROM feats
"""

GAP_PAIRS_SQL = f"""
WITH {TRANSACTIONS_SQL}
SELECT a.cc_num, a.trans_num AS trans_num_a, b.trans_num AS trans_num_b,
       CAST(epoch(b.trans_ts) - epoch(a.trans_ts) AS BIGINT) AS gap_s
FROM transactions a JOIN transactions b
  ON a.cc_num = b.cc_num AND a.trans_num <> b.trans_num
 AND epoch(b.trans_ts) - epoch(a.trans_ts) IN (0, 3600, 86400, 604800)
"""

FIND_TRANSACTION_SQL = FEATURES_SQL + """
SELECT trans_num, cc_num, trans_ts, source, is_fraud, amt, category, card_txn_count_24h, card_avg_amt_prior,
       secs_since_last_txn
FROM feats WHERE trans_num = (SELECT min(trans_num) FROM feats)
"""

SPLIT_SUMMARY_SQL = FEATURES_SQL + """,
labelled AS (
    SELECT is_fraud, CASE WHEN source = 'test' THEN 'test' WHEN trans_ts < TIMESTAMP '2020-04-22 00:00:00' THEN 'train' ELSE 'validation' END AS split
    FROM feats
)
SELECT split, count(*) AS rows, count_if(is_fraud = 1) AS fraud, count_if(is_fraud = 1) / count(*) AS fraud_rate,
       count_if(is_fraud <> 1) / nullif(count_if(is_fraud = 1), 0) AS legit_per_fraud
FROM labelled GROUP BY split
"""
