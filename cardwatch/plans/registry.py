"""Model registry jobs: newest version per family, the promotion gate, tuning summaries.

The registry is the ``model_versions`` table (one row per registered version
with its validation tags and status); versions compare as numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from cardwatch.session import materialize, run_dir
from cardwatch.sources.tables import read_table

# Promotion rules: minimum validation recall and precision (inclusive).
MIN_RECALL = 0.80
MIN_PRECISION = 0.50
REQUIRED_TAGS = ["threshold", "val_pr_auc", "val_precision", "val_recall", "val_cost"]


def latest_per_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of each family; equal times go to the higher version number."""
    v = read_table(spark, data_dir, "model_versions")
    newest = v.groupBy("family").agg(
        F.max(F.struct("created_at", F.col("version").cast("long").alias("_n"), "version", "status")).alias("_m")
    )
    return newest.select("family", "_m.version", "_m.created_at", "_m.status")


def _fmt(x) -> F.Column:
    return F.format_number(x, 4)


def promotion_decision(versions: DataFrame, min_recall: float = MIN_RECALL,
                       min_precision: float = MIN_PRECISION) -> DataFrame:
    """Gate every pending version, pick the winner, and give each touched version its new status.

    Output: version, passed (NULL for the old champion), new_status, reasons.
    """
    candidates = versions.where(F.col("status") == "pending")
    champ = (
        versions.where(F.col("status") == "champion")
        .select(F.col("version").alias("_champ_version"), F.col("val_pr_auc").alias("_champ_pr_auc"))
        .orderBy(F.col("_champ_version").cast("long").desc())
        .limit(1)
    )
    gated = candidates.join(champ, how="left")  # at most one champion row
    recall_ok = F.col("val_recall") >= min_recall
    precision_ok = F.col("val_precision") >= min_precision
    champ_ok = F.col("_champ_pr_auc").isNull() | (F.col("val_pr_auc") >= F.col("_champ_pr_auc"))
    reasons = F.array(
        F.concat(F.when(recall_ok, "PASS").otherwise("FAIL"), F.lit(" recall "), _fmt("val_recall"),
                 F.lit(f" >= {min_recall}")),
        F.concat(F.when(precision_ok, "PASS").otherwise("FAIL"), F.lit(" precision "), _fmt("val_precision"),
                 F.lit(f" >= {min_precision}")),
        F.when(F.col("_champ_pr_auc").isNull(), F.lit("SKIP pr_auc: no champion")).otherwise(
            F.concat(F.when(champ_ok, "PASS").otherwise("FAIL"), F.lit(" pr_auc "), _fmt("val_pr_auc"),
                     F.lit(" >= champion "), _fmt("_champ_pr_auc"))
        ),
    )
    gated = gated.withColumn("passed", recall_ok & precision_ok & champ_ok).withColumn("reasons", reasons)
    winner = (
        gated.where("passed")
        .groupBy()
        .agg(F.min(F.struct("val_cost", (-F.col("val_pr_auc")).alias("_p"),
                            (-F.col("version").cast("long")).alias("_v"), "version")).alias("_w"))
        .select(F.col("_w.version").alias("_winner"))
    )
    cand = gated.crossJoin(winner).select(  # one-row winner table
        "version", "passed",
        F.when(F.col("version") == F.col("_winner"), "champion").otherwise("rejected").alias("new_status"),
        "reasons",
    )
    old = (
        versions.where(F.col("status") == "champion")
        .crossJoin(winner)
        .select(
            "version", F.lit(None).cast("boolean").alias("passed"),
            F.when(F.col("_winner").isNotNull(), "retired").otherwise("champion").alias("new_status"),
            F.array(F.when(F.col("_winner").isNotNull(), F.concat(F.lit("retired for version "), F.col("_winner")))
                    .otherwise(F.lit("kept: no candidate passed"))).alias("reasons"),
        )
    )
    return cand.unionByName(old)


def tuning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trial counts by state per family and the best completed trial (ties: lowest trial_no)."""
    trials = read_table(spark, data_dir, "tuning_trials")
    done = F.col("state") == "COMPLETE"
    agg = trials.groupBy("family").agg(
        F.count_if(done).alias("complete"),
        F.count_if(F.col("state") == "PRUNED").alias("pruned"),
        F.count_if(F.col("state") == "FAIL").alias("failed"),
        F.count_if(F.col("state") == "RUNNING").alias("running"),
        F.max(F.when(done & F.col("value").isNotNull(),
                     F.struct("value", (-F.col("trial_no")).alias("_t"), "trial_no", "params"))).alias("_b"),
    )
    return agg.select(
        "family", "complete", "pruned", "failed", "running",
        F.col("_b.trial_no").alias("best_trial_no"), F.col("_b.value").alias("best_value"),
        F.col("_b.params").alias("best_params"),
    )


def top_trials(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` best completed tuning trials of each family with their parameters (ties: lowest trial_no)."""
    done = read_table(spark, data_dir, "tuning_trials").where((F.col("state") == "COMPLETE") & F.col("value").isNotNull())
    best_first = Window.partitionBy("family").orderBy(F.col("value").desc(), "trial_no")
    ranked = done.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= n)
    return ranked.select("family", "rank", "trial_no", "value", "params", "data_checksum")


TOP_TRIALS_SQL = """
SELECT family, CAST(row_number() OVER best AS INTEGER) AS rank, trial_no, value, params, data_checksum
FROM tuning_trials WHERE state = 'COMPLETE' AND value IS NOT NULL
WINDOW best AS (PARTITION BY family ORDER BY value DESC, trial_no)
QUALIFY row_number() OVER best <= 10
"""

LATEST_PER_FAMILY_SQL = """
SELECT family, version, created_at, status FROM (
    SELECT *, row_number() OVER (PARTITION BY family ORDER BY created_at DESC, CAST(version AS BIGINT) DESC) AS r
    FROM model_versions) WHERE r = 1
"""

TUNING_SUMMARY_SQL = """
WITH b AS (
    SELECT family, trial_no, value, params,
           row_number() OVER (PARTITION BY family ORDER BY value DESC, trial_no) AS r
    FROM tuning_trials WHERE state = 'COMPLETE' AND value IS NOT NULL
)
SELECT t.family, count_if(state = 'COMPLETE') AS complete, count_if(state = 'PRUNED') AS pruned,
       count_if(state = 'FAIL') AS failed, count_if(state = 'RUNNING') AS running,
       any_value(b.trial_no) AS best_trial_no, any_value(b.value) AS best_value, any_value(b.params) AS best_params
FROM tuning_trials t LEFT JOIN (SELECT * FROM b WHERE r = 1) b ON b.family = t.family
GROUP BY t.family
"""
