"""Group fairness audit of the champion's test decisions.

The scored rows are emitted once per attribute (gender text, age band) in one
generator pass and aggregated in a single grouped aggregation — the
``GROUPING SETS ((gender), (age_band))`` shape — so the audit is one scan and
one small shuffle whatever the data size.  Wilson intervals are closed-form
column expressions.  Every age band is listed, also when empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.functions.scalars import ratio_or_null, wilson_bounds
from cardwatch.plans.evaluation import SCORED_SQL, champion_scored
from cardwatch.session import run_dir

# Age bands, closed on the left: [0,30), [30,50), [50,70), [70,200).
AGE_BANDS = [("under 30", 0, 30), ("30-49", 30, 50), ("50-69", 50, 70), ("70+", 70, 200)]
METRICS = [("recall", True), ("precision", True), ("fpr", False)]  # (metric, higher is better)


def age_band(age) -> F.Column:
    c = F.col(age) if isinstance(age, str) else age
    out = None
    for label, lo, hi in AGE_BANDS:
        cond = (c >= lo) & (c < hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def group_table_of(scored: DataFrame, spark: SparkSession) -> DataFrame:
    """Per (attribute, group): counts, rates and their Wilson intervals."""
    flagged = F.col("score") >= F.col("threshold")
    fraud = F.col("y") == 1
    long = scored.select(
        flagged.alias("_flag"), fraud.alias("_fraud"),
        F.inline(F.array(
            F.struct(F.lit("gender").alias("attribute"), F.col("gender").alias("group_name")),
            F.struct(F.lit("age_band").alias("attribute"), age_band("age_at_txn").alias("group_name")),
        )),
    ).where(F.col("group_name").isNotNull())
    agg = long.groupBy("attribute", "group_name").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if("_fraud").alias("fraud"),
        F.count_if("_flag").alias("alerts"),
        F.count_if(F.col("_flag") & F.col("_fraud")).alias("tp"),
        F.count_if(F.col("_flag") & ~F.col("_fraud")).alias("fp"),
    )
    bands = spark.createDataFrame([("age_band", b[0]) for b in AGE_BANDS], "attribute string, group_name string")
    genders = agg.where(F.col("attribute") == "gender").select("attribute", "group_name")
    full = bands.unionByName(genders).join(agg, ["attribute", "group_name"], "left").fillna(
        0, ["transactions", "fraud", "alerts", "tp", "fp"]
    )
    legit = F.col("transactions") - F.col("fraud")
    rec_lo, rec_hi = wilson_bounds("tp", "fraud")
    pre_lo, pre_hi = wilson_bounds("tp", "alerts")
    fpr_lo, fpr_hi = wilson_bounds("fp", legit)
    return full.select(
        "attribute", "group_name", "transactions", "fraud",
        ratio_or_null("fraud", "transactions").alias("fraud_rate"),
        "alerts",
        ratio_or_null("tp", "fraud").alias("recall"), rec_lo.alias("recall_lo"), rec_hi.alias("recall_hi"),
        ratio_or_null("tp", "alerts").alias("precision"), pre_lo.alias("precision_lo"), pre_hi.alias("precision_hi"),
        ratio_or_null("fp", legit).alias("fpr"), fpr_lo.alias("fpr_lo"), fpr_hi.alias("fpr_hi"),
    )


def _group_order() -> F.Column:
    idx = None
    for i, (label, _, _) in enumerate(AGE_BANDS):
        cond = (F.col("attribute") == "age_band") & (F.col("group_name") == label)
        idx = F.when(cond, F.lit(i)) if idx is None else idx.when(cond, F.lit(i))
    return idx.otherwise(F.lit(0))


def gaps_of(groups: DataFrame) -> DataFrame:
    """Best and worst group per (attribute, metric) with difference, ratio and interval overlap."""
    parts = []
    for metric, higher in METRICS:
        parts.append(groups.select(
            "attribute", "group_name", F.lit(metric).alias("metric"), F.lit(higher).alias("_higher"),
            F.col(metric).alias("value"), F.col(f"{metric}_lo").alias("lo"), F.col(f"{metric}_hi").alias("hi"),
            _group_order().alias("_ord"),
        ))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    long = long.where(F.col("value").isNotNull())
    # per (attribute, metric) a handful of groups: small windows
    good = F.when(F.col("_higher"), F.col("value")).otherwise(-F.col("value"))
    w_best = Window.partitionBy("attribute", "metric").orderBy(good.desc(), "_ord", "group_name")
    w_worst = Window.partitionBy("attribute", "metric").orderBy(good.asc(), "_ord", "group_name")
    ranked = long.withColumn("_b", F.row_number().over(w_best)).withColumn("_w", F.row_number().over(w_worst))
    best = ranked.where("_b = 1").select(
        "attribute", "metric", F.col("group_name").alias("best_group"), F.col("value").alias("best_value"),
        F.col("lo").alias("_blo"), F.col("hi").alias("_bhi"),
    )
    worst = ranked.where("_w = 1").select(
        "attribute", "metric", F.col("group_name").alias("worst_group"), F.col("value").alias("worst_value"),
        F.col("lo").alias("_wlo"), F.col("hi").alias("_whi"),
    )
    small = F.least("best_value", "worst_value")
    large = F.greatest("best_value", "worst_value")
    apart = F.coalesce(F.col("_blo") > F.col("_whi"), F.lit(False)) | F.coalesce(
        F.col("_wlo") > F.col("_bhi"), F.lit(False)
    )
    return best.join(worst, ["attribute", "metric"]).select(
        "attribute", "metric", "best_group", "worst_group", "best_value", "worst_value",
        F.abs(F.col("best_value") - F.col("worst_value")).alias("difference"),
        F.when(small != 0, large / small).otherwise(F.lit(float("inf"))).alias("ratio"),
        (~apart).alias("ci_overlap"),
    )


def fairness_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall, precision and false-positive rate with Wilson intervals per gender and age band."""
    return group_table_of(champion_scored(spark, data_dir), spark)


def fairness_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best and worst group per attribute and metric, with difference, ratio and interval overlap."""
    return gaps_of(fairness_by_group(spark, data_dir))


def fairness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the group and gap tables of the champion's test decisions; return the gaps."""
    out = run_dir(spark, "fairness")
    group_table_of(champion_scored(spark, data_dir), spark).write.parquet(out + "/groups")
    groups = spark.read.parquet(out + "/groups")
    gaps_of(groups).write.parquet(out + "/gaps")
    return spark.read.parquet(out + "/gaps")


def fairness_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group metrics unpivoted to '<group>.<metric>' keys and pivoted back to one column per metric."""
    groups = fairness_by_group(spark, data_dir)
    long = groups.select(
        "attribute", "group_name",
        F.explode(F.array(*[
            F.struct(F.concat_ws(".", "group_name", F.lit(m)).alias("key"), F.col(m).alias("value"))
            for m, _ in METRICS
        ])).alias("kv"),
    ).select("attribute", F.col("kv.key").alias("key"), F.col("kv.value").alias("value"))
    parsed = long.select(
        "attribute",
        F.regexp_extract("key", r"^(.*)\.([^.]*)$", 1).alias("group_name"),
        F.regexp_extract("key", r"^(.*)\.([^.]*)$", 2).alias("metric"),
        "value",
    )
    return (
        parsed.groupBy("attribute", "group_name")
        .pivot("metric", [m for m, _ in METRICS])
        .agg(F.first("value", ignorenulls=True))
        .select("attribute", "group_name", *[m for m, _ in METRICS])
    )


FAIRNESS_BY_GROUP_SQL = SCORED_SQL + """,
champ AS (SELECT version, threshold FROM model_versions WHERE status = 'champion'),
t AS (
    SELECT s.y, s.score >= c.threshold AS flag, f.gender, f.age_at_txn
    FROM scored s JOIN champ c USING (version) JOIN feats f USING (trans_num)
    WHERE s.split = 'test'
),
g AS (
    SELECT 'gender' AS attribute, gender AS group_name, y, flag FROM t WHERE gender IS NOT NULL
    UNION ALL
    SELECT 'age_band', CASE WHEN age_at_txn >= 0 AND age_at_txn < 30 THEN 'under 30'
                            WHEN age_at_txn >= 30 AND age_at_txn < 50 THEN '30-49'
                            WHEN age_at_txn >= 50 AND age_at_txn < 70 THEN '50-69'
                            WHEN age_at_txn >= 70 AND age_at_txn < 200 THEN '70+' END, y, flag FROM t
),
bands AS (SELECT * FROM (VALUES ('age_band', 'under 30'), ('age_band', '30-49'), ('age_band', '50-69'),
                                 ('age_band', '70+')) AS b(attribute, group_name)),
keys AS (SELECT * FROM bands UNION SELECT DISTINCT attribute, group_name FROM g WHERE attribute = 'gender'),
a AS (
    SELECT k.attribute, k.group_name, count(g.y) AS transactions, count_if(g.y = 1) AS fraud,
           count_if(g.flag) AS alerts, count_if(g.flag AND g.y = 1) AS tp, count_if(g.flag AND g.y <> 1) AS fp
    FROM keys k LEFT JOIN g ON g.attribute = k.attribute AND g.group_name = k.group_name
    GROUP BY k.attribute, k.group_name
),
r AS (SELECT *, transactions - fraud AS legit FROM a)
SELECT attribute, group_name, transactions, fraud, fraud / nullif(transactions, 0) AS fraud_rate, alerts,
       tp / nullif(fraud, 0) AS recall,
       CASE WHEN fraud > 0 THEN greatest(0, ((tp / fraud) + 1.96 ^ 2 / (2 * fraud)) / (1 + 1.96 ^ 2 / fraud)
            - 1.96 * sqrt((tp / fraud) * (1 - tp / fraud) / fraud + 1.96 ^ 2 / (4 * fraud * fraud)) / (1 + 1.96 ^ 2 / fraud)) END AS recall_lo,
       CASE WHEN fraud > 0 THEN least(1, ((tp / fraud) + 1.96 ^ 2 / (2 * fraud)) / (1 + 1.96 ^ 2 / fraud)
            + 1.96 * sqrt((tp / fraud) * (1 - tp / fraud) / fraud + 1.96 ^ 2 / (4 * fraud * fraud)) / (1 + 1.96 ^ 2 / fraud)) END AS recall_hi,
       tp / nullif(alerts, 0) AS precision,
       CASE WHEN alerts > 0 THEN greatest(0, ((tp / alerts) + 1.96 ^ 2 / (2 * alerts)) / (1 + 1.96 ^ 2 / alerts)
            - 1.96 * sqrt((tp / alerts) * (1 - tp / alerts) / alerts + 1.96 ^ 2 / (4 * alerts * alerts)) / (1 + 1.96 ^ 2 / alerts)) END AS precision_lo,
       CASE WHEN alerts > 0 THEN least(1, ((tp / alerts) + 1.96 ^ 2 / (2 * alerts)) / (1 + 1.96 ^ 2 / alerts)
            + 1.96 * sqrt((tp / alerts) * (1 - tp / alerts) / alerts + 1.96 ^ 2 / (4 * alerts * alerts)) / (1 + 1.96 ^ 2 / alerts)) END AS precision_hi,
       fp / nullif(legit, 0) AS fpr,
       CASE WHEN legit > 0 THEN greatest(0, ((fp / legit) + 1.96 ^ 2 / (2 * legit)) / (1 + 1.96 ^ 2 / legit)
            - 1.96 * sqrt((fp / legit) * (1 - fp / legit) / legit + 1.96 ^ 2 / (4 * legit * legit)) / (1 + 1.96 ^ 2 / legit)) END AS fpr_lo,
       CASE WHEN legit > 0 THEN least(1, ((fp / legit) + 1.96 ^ 2 / (2 * legit)) / (1 + 1.96 ^ 2 / legit)
            + 1.96 * sqrt((fp / legit) * (1 - fp / legit) / legit + 1.96 ^ 2 / (4 * legit * legit)) / (1 + 1.96 ^ 2 / legit)) END AS fpr_hi
FROM r
"""

FAIRNESS_PIVOT_SQL = f"""
SELECT attribute, group_name, recall, precision, fpr FROM ({FAIRNESS_BY_GROUP_SQL})
"""

FAIRNESS_GAPS_SQL = f"""
WITH fg AS ({FAIRNESS_BY_GROUP_SQL}),
long AS (
    SELECT attribute, group_name, 'recall' AS metric, recall AS value, recall_lo AS lo, recall_hi AS hi, true AS higher FROM fg
    UNION ALL SELECT attribute, group_name, 'precision', precision, precision_lo, precision_hi, true FROM fg
    UNION ALL SELECT attribute, group_name, 'fpr', fpr, fpr_lo, fpr_hi, false FROM fg
),
o AS (
    SELECT *, CASE WHEN attribute = 'age_band' THEN CASE group_name WHEN 'under 30' THEN 0 WHEN '30-49' THEN 1
              WHEN '50-69' THEN 2 ELSE 3 END ELSE 0 END AS ord
    FROM long WHERE value IS NOT NULL
),
r AS (
    SELECT *,
        row_number() OVER (PARTITION BY attribute, metric
                           ORDER BY CASE WHEN higher THEN -value ELSE value END, ord, group_name) AS rb,
        row_number() OVER (PARTITION BY attribute, metric
                           ORDER BY CASE WHEN higher THEN value ELSE -value END, ord, group_name) AS rw
    FROM o
)
SELECT b.attribute, b.metric, b.group_name AS best_group, w.group_name AS worst_group,
       b.value AS best_value, w.value AS worst_value, abs(b.value - w.value) AS difference,
       CASE WHEN least(b.value, w.value) <> 0 THEN greatest(b.value, w.value) / least(b.value, w.value)
            ELSE CAST('infinity' AS DOUBLE) END AS ratio,
       NOT (coalesce(b.lo > w.hi, false) OR coalesce(w.lo > b.hi, false)) AS ci_overlap
FROM r b JOIN r w ON b.attribute = w.attribute AND b.metric = w.metric AND b.rb = 1 AND w.rw = 1
"""
