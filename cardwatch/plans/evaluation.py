"""Model evaluation jobs over registered scores.

A scored set of (version, split) is the distinct ``txn_scores`` rows of that
version joined on ``trans_num`` to the feature rows of that split, with the
label and amount taken from the feature table.  All per-version jobs run for
every version and split in one plan (the version and split are group keys).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.functions import scalars as S
from cardwatch.operators import curves as C
from cardwatch.plans.features import FEATURES_SQL, static_rows, with_split
from cardwatch.session import materialize, shared_root
from cardwatch.sources.storage import exists, fingerprint
from cardwatch.sources.tables import read_table, table_path

GROUP = ["version", "split"]


def split_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with their split; scored sets read only ids, label, amount and row features."""
    return with_split(static_rows(spark, data_dir))


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered scores, each (trans_num, version) once (repeated rows are copies)."""
    return read_table(spark, data_dir, "txn_scores").dropDuplicates(["trans_num", "version"])


def scored_sets_from(score_rows: DataFrame, split_rows: DataFrame) -> DataFrame:
    feats = split_rows.select(
        "trans_num", "split", F.col("is_fraud").alias("y"), "amt", "trans_ts", "gender", "age_at_txn"
    )
    return score_rows.select("trans_num", "version", "score").join(feats, "trans_num")


def scored_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct registered scores joined to the feature rows of their split."""
    return scored_sets_from(scores(spark, data_dir), split_features(spark, data_dir))


def versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry of model versions."""
    return read_table(spark, data_dir, "model_versions")


def champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The champion version row (the newest if several carry the marker)."""
    v = versions(spark, data_dir).where(F.col("status") == "champion")
    w = Window.orderBy(F.col("version").cast("int").desc())
    return v.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def champion_scored(spark: SparkSession, data_dir: str, split: str = "test") -> DataFrame:
    """Champion scored set on one split, with the champion's registered threshold."""
    champ = champion(spark, data_dir).select("version", "threshold")
    own = read_table(spark, data_dir, "txn_scores").join(champ, "version").dropDuplicates(["trans_num", "version"])
    rows = split_features(spark, data_dir).where(F.col("split") == split)
    return scored_sets_from(own, rows).join(champ, "version")


# ---------------------------------------------------------------- queries


def operating_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each version at its registered threshold, per split (versions without one give no row)."""
    thr = versions(spark, data_dir).where(F.col("threshold").isNotNull()).select("version", "threshold")
    pts = C.operating_points(scored_sets(spark, data_dir).join(thr, "version"), GROUP)
    return pts.select(
        "version", "split", "threshold", "tp", "fp", "fn", "tn", "alerts", "caught_amount",
        "missed_amount", "fp_cost", "total_cost", "precision", "recall", "f1",
    )


def _curve(spark, data_dir):
    return C.cost_curve_of(scored_sets(spark, data_dir), GROUP)


def cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, amounts and cost at +infinity and every distinct score, per version and split."""
    return _curve(spark, data_dir).select(
        "version", "split", "threshold", "tp", "fp", "fn", "tn", "caught_amount", "missed_amount", "cost"
    )


def best_cost_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum-cost threshold per version and split; equal costs go to the higher threshold."""
    return C.best_cost_of(_curve(spark, data_dir), GROUP)


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-F1 threshold per version and split; ties go to the higher threshold."""
    return C.best_f1_of(_curve(spark, data_dir), GROUP)


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-wise average precision per version and split."""
    return C.pr_auc_of(_curve(spark, data_dir), GROUP)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve with ties averaged, per version and split."""
    return C.roc_auc_of(_curve(spark, data_dir), GROUP)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at every distinct score, per version and split."""
    return C.pr_curve_of(_curve(spark, data_dir), GROUP)


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes, AUCs, best-cost and best-F1 points, flag-nothing cost and saving per version and split."""
    return C.evaluation_of(scored_sets(spark, data_dir), GROUP)


def monthly_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champion's test results per month at its registered threshold (never re-optimised)."""
    scored = champion_scored(spark, data_dir).withColumn("month", S.month_key("trans_ts"))
    pts = C.operating_points(scored, ["month"])
    return pts.select(
        "month", (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("rows"),
        (F.col("tp") + F.col("fn")).alias("fraud"), "alerts", "tp", "fp", "fn",
        "missed_amount", "fp_cost", "total_cost", "precision", "recall",
    )


def threshold_backtest_of(scored: DataFrame) -> DataFrame:
    """Monthly test cost at the fixed ``threshold``, at one tuned on all earlier months, and at the month's own best.

    ``scored`` holds one version's validation and test rows.  Each row is handed to every later
    test month, so the work grows with the number of months.
    """
    rows = scored.withColumn("month", S.month_key("trans_ts"))
    test = rows.where(F.col("split") == "test")
    start = F.trunc("trans_ts", "month")
    last = test.agg(F.max(start)).first()[0]
    later = F.sequence(F.add_months(start, 1), F.lit(last).cast("date"), F.expr("interval 1 month"))
    earlier = rows.where(start < F.lit(last)).select("score", "y", "amt", F.explode(later).alias("of"))
    earlier = earlier.select("score", "y", "amt", F.date_format("of", "yyyy-MM").alias("month"))

    def priced(name: str, at: DataFrame) -> DataFrame:
        points = C.operating_points(at.where(F.col("threshold").isNotNull()), ["month"])
        return points.select("month", F.col("threshold").alias(f"{name}_threshold"), F.col("total_cost").alias(f"{name}_cost"))

    def tuned(on: DataFrame) -> DataFrame:
        best = C.best_cost_of(C.cost_curve_of(on, ["month"]), ["month"]).select("month", "threshold")
        return test.drop("threshold").join(best, "month")

    months = test.groupBy("month").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("y") == 1).alias("fraud"))
    return (
        months.join(priced("fixed", test), "month", "left").join(priced("retuned", tuned(earlier)), "month", "left")
        .join(priced("hindsight", tuned(test)), "month", "left")
        .select("month", "rows", "fraud", *[f"{n}_{c}" for n in ("fixed", "retuned", "hindsight") for c in ("threshold", "cost")])
    )


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Would tuning the champion's threshold anew before each month have cost less than keeping it?"""
    champ = champion(spark, data_dir).select("version", "threshold")
    scored = scored_sets(spark, data_dir).where(F.col("split").isin("validation", "test")).join(champ, "version")
    return threshold_backtest_of(materialize(spark, scored, "backtest_rows"))


def amount_threshold(split_rows: DataFrame) -> DataFrame:
    """Minimum-cost amount threshold learnt on validation rows (score := amount)."""
    val = split_rows.where(F.col("split") == "validation").select(
        F.lit("amount").alias("rule"), F.col("is_fraud").alias("y"), F.col("amt").alias("score"), "amt"
    )
    return C.best_cost_of(C.cost_curve_of(val, ["rule"]), ["rule"]).select("rule", "threshold")


def amount_rule_points(split_rows: DataFrame) -> DataFrame:
    x = amount_threshold(split_rows)
    test = split_rows.where(F.col("split") == "test").select(
        F.lit("amount").alias("rule"), F.col("is_fraud").alias("y"), F.col("amt").alias("score"), "amt"
    )
    return C.operating_points(test.join(x, "rule"), ["rule"])


def amount_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag when amount >= X, X learnt on validation, measured on all test rows."""
    pts = amount_rule_points(materialize(spark, split_features(spark, data_dir), "split_rows"))
    return pts.select("threshold", "tp", "fp", "fn", "alerts", "recall", "precision", "total_cost")


def final_evaluation(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    """One-time test evaluation of the champion (see :func:`final_evaluation_of`).

    The test split is evaluated once per champion version and data set.  The run is recorded
    with the version, together with the monthly breakdown; a second one is refused with
    ``RuntimeError`` unless ``force`` is given.
    """
    champ_version = champion(spark, data_dir).select("version").first()
    name = f"{fingerprint(spark, table_path(data_dir, 'card_txns'))}-v{champ_version[0] if champ_version else 'none'}"
    record = os.path.join(shared_root(spark), "cardwatch", "final_evaluation", name)
    if exists(spark, os.path.join(record, "result", "_SUCCESS")):
        if not force:
            raise RuntimeError(f"the champion was evaluated on test before; its result is in {record}")
        record += f"-forced-{uuid.uuid4().hex[:8]}"
    result = final_evaluation_of(spark, data_dir)
    monthly_breakdown(spark, data_dir).write.mode("overwrite").parquet(os.path.join(record, "monthly"))
    result.write.mode("overwrite").parquet(os.path.join(record, "result"))
    return spark.read.parquet(os.path.join(record, "result"))


def final_evaluation_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champion on test at its threshold against hindsight, flag-nothing and the amount rule."""
    split_rows = materialize(spark, split_features(spark, data_dir), "split_rows")
    champ = champion(spark, data_dir).select("version", "threshold")
    test = scored_sets_from(scores(spark, data_dir), split_rows).where(F.col("split") == "test")
    test = materialize(spark, test.join(champ.select("version"), "version"), "final_test")
    cols = ["strategy", "threshold", "tp", "fp", "fn", "alerts", "precision", "recall", "total_cost"]
    model = C.operating_points(test.join(champ, "version"), ["version"]).withColumn("strategy", F.lit("model"))
    hind_t = C.best_cost_of(C.cost_curve_of(test, ["version"]), ["version"]).select("version", "threshold")
    hindsight = C.operating_points(test.join(hind_t, "version"), ["version"]).withColumn("strategy", F.lit("hindsight"))
    nothing = C.operating_points(test.withColumn("threshold", F.lit(C.INF)), ["version"]).withColumn(
        "strategy", F.lit("flag_nothing")
    )
    rule = amount_rule_points(split_rows).withColumn("strategy", F.lit("amount_rule"))
    return model.select(cols).unionByName(hindsight.select(cols)).unionByName(nothing.select(cols)).unionByName(
        rule.select(cols)
    )


def decide(score_rows: DataFrame, version_rows: DataFrame, version: str | None, override: float | None) -> DataFrame:
    """Flag when score >= threshold; an override threshold wins over the registered one."""
    if version is None:
        chosen = version_rows.where(F.col("status") == "champion").select("version", "threshold")
    else:
        chosen = version_rows.where(F.col("version") == F.lit(version)).select("version", "threshold")
    if override is not None:
        chosen = chosen.withColumn("threshold", F.lit(float(override)))
    chosen = chosen.where(F.col("threshold").isNotNull())
    return score_rows.join(chosen, "version").select(
        "trans_num", "version", "score", "threshold",
        F.when(F.col("score") >= F.col("threshold"), "flagged").otherwise("approved").alias("decision"),
    )


def decide_flags(spark: SparkSession, data_dir: str, version: str | None = None,
                 override: float | None = None) -> DataFrame:
    """Flagged or approved per scored transaction; an override threshold wins over the registered one."""
    return decide(scores(spark, data_dir), versions(spark, data_dir), version, override)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation metrics per version, ranked by average precision (ties: newer version first)."""
    ev = C.evaluation_of(scored_sets(spark, data_dir).where(F.col("split") == "validation"), GROUP)
    fam = versions(spark, data_dir).select("version", "family")
    w = Window.orderBy(F.col("pr_auc").desc_nulls_last(), F.col("version").cast("int").desc())
    return ev.join(fam, "version", "left").select(
        "version", "family", "pr_auc", "roc_auc", "cost_threshold", "cost",
        F.row_number().over(w).alias("rank"),
    )


# ------------------------------------------------------------ SQL statements

SCORED_SQL = FEATURES_SQL + """,
split_rows AS (
    SELECT *, CASE WHEN source = 'test' THEN 'test'
                   WHEN trans_ts < TIMESTAMP '2020-04-22 00:00:00' THEN 'train'
                   WHEN trans_ts < TIMESTAMP '2020-06-22 00:00:00' THEN 'validation' END AS split
    FROM feats
),
scored AS (
    SELECT s.version, f.split, s.trans_num, s.score, f.is_fraud AS y, f.amt, f.trans_ts
    FROM (SELECT DISTINCT trans_num, version, score FROM txn_scores) s JOIN split_rows f USING (trans_num)
),
per_score AS (
    SELECT version, split, score, count_if(y = 1) AS nf, count_if(y <> 1) AS nl,
           sum(CASE WHEN y = 1 THEN CAST(amt AS DECIMAL(38, 6)) ELSE 0 END) AS af
    FROM scored GROUP BY version, split, score
),
cum AS (
    SELECT *, sum(nf) OVER w AS tp, sum(nl) OVER w AS fp, sum(af) OVER w AS caught,
           sum(nf) OVER g AS p, sum(nl) OVER g AS n, sum(af) OVER g AS total
    FROM per_score
    WINDOW w AS (PARTITION BY version, split ORDER BY score DESC ROWS UNBOUNDED PRECEDING),
           g AS (PARTITION BY version, split)
),
curve AS (
    SELECT version, split, score AS threshold, tp, fp, p - tp AS fn, n - fp AS tn, caught,
           total - caught AS missed, nf, nl, p, n FROM cum
    UNION ALL
    SELECT DISTINCT version, split, CAST('infinity' AS DOUBLE), 0, 0, p, n, 0, total, 0, 0, p, n FROM cum
)
"""

# Every threshold is tried on every row, in place of running totals.
THRESHOLD_BACKTEST_SQL = SCORED_SQL + """,
champ AS (SELECT version, threshold FROM model_versions WHERE status = 'champion' ORDER BY CAST(version AS INTEGER) DESC LIMIT 1),
mine AS (
    SELECT strftime(trans_ts, '%Y-%m') AS month, split, score, y, CAST(amt AS DECIMAL(18, 2)) AS amt, threshold
    FROM scored JOIN champ USING (version) WHERE split IN ('validation', 'test')
),
months AS (
    SELECT month, count(*) AS rows, count_if(y = 1) AS fraud, any_value(threshold) AS t FROM mine WHERE split = 'test' GROUP BY month
),
basis AS (
    SELECT m.month, 'retuned' AS kind, r.score, r.y, r.amt FROM months m JOIN mine r ON r.month < m.month
    UNION ALL SELECT month, 'hindsight', score, y, amt FROM mine WHERE split = 'test'
),
tried AS (SELECT month, kind, score AS t FROM basis UNION SELECT month, kind, CAST('infinity' AS DOUBLE) FROM basis),
costs AS (
    SELECT month, kind, t, sum(CASE WHEN y = 1 AND score < t THEN amt WHEN y <> 1 AND score >= t THEN 5 ELSE 0 END) AS cost
    FROM tried JOIN basis USING (month, kind) GROUP BY ALL
),
chosen AS (
    SELECT month, kind, t FROM costs QUALIFY row_number() OVER (PARTITION BY month, kind ORDER BY cost, t DESC) = 1
    UNION ALL SELECT month, 'fixed', t FROM months WHERE t IS NOT NULL
),
priced AS (
    SELECT month, kind, t, sum(CASE WHEN y = 1 AND score < t THEN amt WHEN y <> 1 AND score >= t THEN 5 ELSE 0 END) AS cost
    FROM chosen c JOIN (SELECT month, score, y, amt FROM mine WHERE split = 'test') USING (month) GROUP BY ALL
)
SELECT month, any_value(rows) AS rows, any_value(fraud) AS fraud,
       max(p.t) FILTER (kind = 'fixed') AS fixed_threshold, CAST(max(cost) FILTER (kind = 'fixed') AS DOUBLE) AS fixed_cost,
       max(p.t) FILTER (kind = 'retuned') AS retuned_threshold, CAST(max(cost) FILTER (kind = 'retuned') AS DOUBLE) AS retuned_cost,
       max(p.t) FILTER (kind = 'hindsight') AS hindsight_threshold, CAST(max(cost) FILTER (kind = 'hindsight') AS DOUBLE) AS hindsight_cost
FROM months m JOIN priced p USING (month) GROUP BY month
"""

COST_CURVE_SQL = SCORED_SQL + """
SELECT version, split, threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CAST(fn AS BIGINT) AS fn, CAST(tn AS BIGINT) AS tn, CAST(caught AS DOUBLE) AS caught_amount,
       CAST(missed AS DOUBLE) AS missed_amount, CAST(missed + 5 * fp AS DOUBLE) AS cost
FROM curve
"""

BEST_COST_THRESHOLD_SQL = SCORED_SQL + """,
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY version, split ORDER BY missed + 5 * fp, threshold DESC) AS r
    FROM curve
)
SELECT version, split, threshold, CAST(missed + 5 * fp AS DOUBLE) AS cost, CAST(tp AS BIGINT) AS tp,
       CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall
FROM ranked WHERE r = 1
"""

BEST_F1_THRESHOLD_SQL = SCORED_SQL + """,
f AS (SELECT *, CASE WHEN tp > 0 THEN 2.0 * tp / (2.0 * tp + fp + fn) ELSE 0 END AS f1 FROM curve),
ranked AS (SELECT *, row_number() OVER (PARTITION BY version, split ORDER BY f1 DESC, threshold DESC) AS r FROM f)
SELECT version, split, threshold, f1, CAST(missed + 5 * fp AS DOUBLE) AS cost, CAST(tp AS BIGINT) AS tp,
       CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn
FROM ranked WHERE r = 1
"""

PR_AUC_SQL = SCORED_SQL + """
SELECT version, split,
       CASE WHEN max(p) > 0 THEN sum(nf * (tp / (tp + fp))) / max(p) END AS pr_auc
FROM curve WHERE threshold <> CAST('infinity' AS DOUBLE) GROUP BY version, split
"""

ROC_AUC_SQL = SCORED_SQL + """,
o AS (
    SELECT *, lag(tp, 1, 0) OVER w AS tp0, lag(fp, 1, 0) OVER w AS fp0 FROM curve
    WINDOW w AS (PARTITION BY version, split ORDER BY threshold DESC)
)
SELECT version, split,
       CASE WHEN max(p) > 0 AND max(n) > 0 THEN sum((fp - fp0) * (tp + tp0) / 2.0) / (max(p) * max(n)) END AS roc_auc
FROM o GROUP BY version, split
"""

PR_CURVE_SQL = SCORED_SQL + """
SELECT version, split, threshold, tp / (tp + fp) AS precision,
       CASE WHEN p > 0 THEN tp / p ELSE 0 END AS recall
FROM curve WHERE threshold <> CAST('infinity' AS DOUBLE)
"""

OPERATING_POINT_SQL = SCORED_SQL + """,
pts AS (
    SELECT s.version, s.split, v.threshold,
           count_if(score >= v.threshold AND y = 1) AS tp, count_if(score >= v.threshold AND y <> 1) AS fp,
           count_if(score < v.threshold AND y = 1) AS fn, count_if(score < v.threshold AND y <> 1) AS tn,
           coalesce(sum(CASE WHEN score >= v.threshold AND y = 1 THEN CAST(amt AS DECIMAL(38, 6)) END), 0) AS caught,
           coalesce(sum(CASE WHEN score < v.threshold AND y = 1 THEN CAST(amt AS DECIMAL(38, 6)) END), 0) AS missed
    FROM scored s JOIN model_versions v ON s.version = v.version
    WHERE v.threshold IS NOT NULL GROUP BY s.version, s.split, v.threshold
),
r AS (
    SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
           CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM pts
)
SELECT version, split, threshold, tp, fp, fn, tn, tp + fp AS alerts, CAST(caught AS DOUBLE) AS caught_amount,
       CAST(missed AS DOUBLE) AS missed_amount, 5.0 * fp AS fp_cost, CAST(missed + 5 * fp AS DOUBLE) AS total_cost,
       precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
FROM r
"""

DECIDE_FLAGS_SQL = """
SELECT s.trans_num, s.version, s.score, v.threshold,
       CASE WHEN s.score >= v.threshold THEN 'flagged' ELSE 'approved' END AS decision
FROM (SELECT DISTINCT trans_num, version, score FROM txn_scores) s
JOIN model_versions v ON s.version = v.version
WHERE v.status = 'champion' AND v.threshold IS NOT NULL
"""

MONTHLY_BREAKDOWN_SQL = SCORED_SQL + """,
champ AS (SELECT version, threshold FROM model_versions WHERE status = 'champion'),
t AS (SELECT s.*, c.threshold, strftime(trans_ts, '%Y-%m') AS month FROM scored s JOIN champ c USING (version)
      WHERE split = 'test'),
m AS (
    SELECT month, count(*) AS rows, count_if(y = 1) AS fraud, count_if(score >= threshold) AS alerts,
           count_if(score >= threshold AND y = 1) AS tp, count_if(score >= threshold AND y <> 1) AS fp,
           count_if(score < threshold AND y = 1) AS fn,
           coalesce(sum(CASE WHEN score < threshold AND y = 1 THEN CAST(amt AS DECIMAL(38, 6)) END), 0) AS missed
    FROM t GROUP BY month
)
SELECT month, rows, fraud, alerts, tp, fp, fn, CAST(missed AS DOUBLE) AS missed_amount, 5.0 * fp AS fp_cost,
       CAST(missed + 5 * fp AS DOUBLE) AS total_cost,
       CASE WHEN alerts > 0 THEN tp / alerts ELSE 0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall
FROM m
"""

AMOUNT_RULE_SQL = FEATURES_SQL + """,
split_rows AS (
    SELECT *, CASE WHEN source = 'test' THEN 'test'
                   WHEN trans_ts < TIMESTAMP '2020-04-22 00:00:00' THEN 'train'
                   WHEN trans_ts < TIMESTAMP '2020-06-22 00:00:00' THEN 'validation' END AS split
    FROM feats
),
v AS (SELECT amt AS score, is_fraud AS y, CAST(amt AS DECIMAL(38, 6)) AS a FROM split_rows WHERE split = 'validation'),
ps AS (SELECT score, count_if(y = 1) AS nf, count_if(y <> 1) AS nl, sum(CASE WHEN y = 1 THEN a ELSE 0 END) AS af
       FROM v GROUP BY score),
c AS (SELECT score, sum(nl) OVER w AS fp, sum(af) OVER () - sum(af) OVER w AS missed FROM ps
      WINDOW w AS (ORDER BY score DESC ROWS UNBOUNDED PRECEDING)),
cand AS (SELECT score AS threshold, missed + 5 * fp AS cost FROM c
         UNION ALL SELECT CAST('infinity' AS DOUBLE), (SELECT sum(af) FROM ps)),
x AS (SELECT threshold FROM cand ORDER BY cost, threshold DESC LIMIT 1),
t AS (SELECT amt, is_fraud AS y, amt >= (SELECT threshold FROM x) AS f FROM split_rows WHERE split = 'test'),
r AS (SELECT count_if(f AND y = 1) AS tp, count_if(f AND y <> 1) AS fp, count_if(NOT f AND y = 1) AS fn,
             coalesce(sum(CASE WHEN NOT f AND y = 1 THEN CAST(amt AS DECIMAL(38, 6)) END), 0) AS missed FROM t)
SELECT (SELECT threshold FROM x) AS threshold, tp, fp, fn, tp + fp AS alerts,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
       CAST(missed + 5 * fp AS DOUBLE) AS total_cost
FROM r
"""

EVALUATE_MODEL_SQL = SCORED_SQL + """,
sizes AS (SELECT version, split, max(p) + max(n) AS n, max(p) AS n_fraud, max(CAST(missed AS DOUBLE)) FILTER (WHERE threshold = CAST('infinity' AS DOUBLE)) AS flag_nothing_cost FROM curve GROUP BY ALL),
pr AS (SELECT version, split, CASE WHEN max(p) > 0 THEN sum(nf * (tp / (tp + fp))) / max(p) END AS pr_auc
       FROM curve WHERE threshold <> CAST('infinity' AS DOUBLE) GROUP BY ALL),
o AS (SELECT *, lag(tp, 1, 0) OVER w AS tp0, lag(fp, 1, 0) OVER w AS fp0 FROM curve
      WINDOW w AS (PARTITION BY version, split ORDER BY threshold DESC)),
roc AS (SELECT version, split, CASE WHEN max(p) > 0 AND max(n) > 0
               THEN sum((fp - fp0) * (tp + tp0) / 2.0) / (max(p) * max(n)) END AS roc_auc FROM o GROUP BY ALL),
bc AS (SELECT version, split, threshold AS cost_threshold, CAST(missed + 5 * fp AS DOUBLE) AS cost,
              CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS cost_precision,
              CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS cost_recall
       FROM (SELECT *, row_number() OVER (PARTITION BY version, split ORDER BY missed + 5 * fp, threshold DESC) AS r
             FROM curve) WHERE r = 1),
bf AS (SELECT version, split, threshold AS f1_threshold, f1
       FROM (SELECT *, CASE WHEN tp > 0 THEN 2.0 * tp / (2.0 * tp + fp + fn) ELSE 0 END AS f1,
                    row_number() OVER (PARTITION BY version, split
                                       ORDER BY CASE WHEN tp > 0 THEN 2.0 * tp / (2.0 * tp + fp + fn) ELSE 0 END DESC,
                                                threshold DESC) AS r
             FROM curve) WHERE r = 1)
SELECT version, split, CAST(n AS BIGINT) AS n, CAST(n_fraud AS BIGINT) AS n_fraud, pr_auc, roc_auc, cost_threshold, cost,
       cost_precision, cost_recall, f1_threshold, f1, flag_nothing_cost,
       CASE WHEN n_fraud > 0 THEN 1 - cost / flag_nothing_cost END AS saving
FROM sizes JOIN pr USING (version, split) JOIN roc USING (version, split) JOIN bc USING (version, split)
     JOIN bf USING (version, split)
"""

MODEL_COMPARISON_SQL = f"""
WITH e AS ({EVALUATE_MODEL_SQL})
SELECT e.version, v.family, e.pr_auc, e.roc_auc, e.cost_threshold, e.cost,
       CAST(row_number() OVER (ORDER BY e.pr_auc DESC NULLS LAST, CAST(e.version AS BIGINT) DESC) AS INTEGER) AS rank
FROM e LEFT JOIN model_versions v ON v.version = e.version
WHERE e.split = 'validation'
"""

FINAL_EVALUATION_SQL = SCORED_SQL + f""",
champ AS (SELECT version, threshold FROM model_versions WHERE status = 'champion'),
ct AS (SELECT c.* FROM curve c JOIN champ USING (version) WHERE c.split = 'test'),
m AS (
    SELECT 'model' AS strategy, ch.threshold,
           count_if(s.score >= ch.threshold AND s.y = 1) AS tp, count_if(s.score >= ch.threshold AND s.y <> 1) AS fp,
           count_if(s.score < ch.threshold AND s.y = 1) AS fn,
           coalesce(sum(CASE WHEN s.score < ch.threshold AND s.y = 1 THEN CAST(s.amt AS DECIMAL(38, 6)) END), 0) AS missed
    FROM scored s JOIN champ ch USING (version) WHERE s.split = 'test' GROUP BY ch.threshold
),
h AS (
    SELECT 'hindsight' AS strategy, threshold, tp, fp, fn, missed
    FROM ct ORDER BY missed + 5 * fp, threshold DESC LIMIT 1
),
z AS (SELECT 'flag_nothing' AS strategy, threshold, tp, fp, fn, missed FROM ct
      WHERE threshold = CAST('infinity' AS DOUBLE)),
u AS (SELECT * FROM m UNION ALL SELECT * FROM h UNION ALL SELECT * FROM z)
SELECT strategy, threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn,
       CAST(tp + fp AS BIGINT) AS alerts,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
       CAST(missed + 5 * fp AS DOUBLE) AS total_cost
FROM u
UNION ALL
SELECT 'amount_rule', threshold, tp, fp, fn, alerts, precision, recall, total_cost FROM ({AMOUNT_RULE_SQL})
"""
