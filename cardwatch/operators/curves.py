"""Threshold operators on scored sets: operating points, cost curve, AUCs.

A scored set is rows of (group columns..., y, score, amt).  Flagged means
``score >= threshold``; a missed fraud costs its amount and every false alarm
costs a fixed review fee.  Money is summed as exact decimals, so equal costs
stay equal and tie rules (highest threshold wins) are deterministic.

The curve is built from one aggregate per distinct score (ties flagged
together by construction) followed by distributed running totals in
descending score order; AUCs are single aggregates over the curve.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.scalars import FALSE_POSITIVE_COST, f1_score, ratio_or_zero
from cardwatch.operators.prefix import running_totals
from cardwatch.session import materialize

MONEY = "decimal(38,6)"
INF = float("inf")


def _money(c) -> F.Column:
    return (F.col(c) if isinstance(c, str) else c).cast(MONEY)


def operating_points(scored: DataFrame, group: list[str], threshold: str = "threshold",
                     fp_cost: float = FALSE_POSITIVE_COST) -> DataFrame:
    """Confusion counts, amounts, cost and ratios at a per-row threshold column."""
    flagged = F.col("score") >= F.col(threshold)
    fraud = F.col("y") == 1
    agg = scored.groupBy(*group, threshold).agg(
        F.count_if(flagged & fraud).alias("tp"),
        F.count_if(flagged & ~fraud).alias("fp"),
        F.count_if(~flagged & fraud).alias("fn"),
        F.count_if(~flagged & ~fraud).alias("tn"),
        F.coalesce(F.sum(F.when(flagged & fraud, _money("amt"))), F.lit(0).cast(MONEY)).alias("_caught"),
        F.coalesce(F.sum(F.when(~flagged & fraud, _money("amt"))), F.lit(0).cast(MONEY)).alias("_missed"),
    )
    return _with_ratios(agg, fp_cost)


def _with_ratios(agg: DataFrame, fp_cost: float) -> DataFrame:
    fp_money = F.col("fp").cast(MONEY) * F.lit(fp_cost).cast(MONEY)
    return agg.select(
        "*",
        (F.col("tp") + F.col("fp")).alias("alerts"),
        F.col("_caught").cast("double").alias("caught_amount"),
        F.col("_missed").cast("double").alias("missed_amount"),
        fp_money.cast("double").alias("fp_cost"),
        (F.col("_missed") + fp_money).cast("double").alias("total_cost"),
        ratio_or_zero("tp", F.col("tp") + F.col("fp")).alias("precision"),
        ratio_or_zero("tp", F.col("tp") + F.col("fn")).alias("recall"),
    ).withColumn(
        "f1",
        F.when(F.col("precision") + F.col("recall") > 0,
               2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0),
    ).drop("_caught", "_missed")


def score_profile(scored: DataFrame, group: list[str]) -> DataFrame:
    """Per (group, distinct score): fraud count, legit count, fraud amount; plus group totals."""
    per_score = scored.groupBy(*group, "score").agg(
        F.count_if(F.col("y") == 1).alias("n_fraud"),
        F.count_if(F.col("y") != 1).alias("n_legit"),
        F.coalesce(F.sum(F.when(F.col("y") == 1, _money("amt"))), F.lit(0).cast(MONEY)).alias("amt_fraud"),
    )
    return per_score


def cost_curve_of(scored: DataFrame, group: list[str], fp_cost: float = FALSE_POSITIVE_COST) -> DataFrame:
    """One row per group and threshold in {+inf} ∪ distinct scores, thresholds descending.

    Columns: group..., threshold, tp, fp, fn, tn, caught_amount, missed_amount, cost,
    plus n_fraud / n_legit at that exact score (0 on the +inf row).
    """
    per_score = materialize(scored.sparkSession, score_profile(scored, group), "score_profile")
    cum = running_totals(per_score, group, "score", ["n_fraud", "n_legit", "amt_fraud"], descending=True)
    totals = per_score.groupBy(*group).agg(
        F.sum("n_fraud").alias("P"), F.sum("n_legit").alias("N"), F.sum("amt_fraud").alias("_total_amt")
    )
    rows = cum.select(
        *group,
        F.col("score").alias("threshold"),
        F.col("n_fraud_cum").alias("tp"),
        F.col("n_legit_cum").alias("fp"),
        F.col("amt_fraud_cum").alias("_caught"),
        "n_fraud", "n_legit",
    )
    inf_rows = totals.select(
        *group, F.lit(INF).alias("threshold"), F.lit(0).cast("long").alias("tp"), F.lit(0).cast("long").alias("fp"),
        F.lit(0).cast(MONEY).alias("_caught"), F.lit(0).cast("long").alias("n_fraud"), F.lit(0).cast("long").alias("n_legit"),
    )
    curve = rows.unionByName(inf_rows).join(totals, group, "left")
    fp_money = F.col("fp").cast(MONEY) * F.lit(fp_cost).cast(MONEY)
    missed = F.col("_total_amt") - F.col("_caught")
    return curve.select(
        *group,
        "threshold",
        F.col("tp").cast("long").alias("tp"),
        F.col("fp").cast("long").alias("fp"),
        (F.col("P") - F.col("tp")).cast("long").alias("fn"),
        (F.col("N") - F.col("fp")).cast("long").alias("tn"),
        F.col("_caught").cast("double").alias("caught_amount"),
        missed.cast("double").alias("missed_amount"),
        (missed + fp_money).cast("double").alias("cost"),
        (missed + fp_money).alias("_cost_exact"),
        F.col("n_fraud").cast("long").alias("n_fraud"),
        F.col("n_legit").cast("long").alias("n_legit"),
        F.col("P").cast("long").alias("P"),
        F.col("N").cast("long").alias("N"),
    )


def best_cost_of(curve: DataFrame, group: list[str]) -> DataFrame:
    """Lowest-cost row per group; equal costs go to the highest threshold."""
    pick = curve.groupBy(*group).agg(
        F.min(F.struct(F.col("_cost_exact"), (-F.col("threshold")).alias("_neg_t"), "threshold", "cost",
                       "tp", "fp", "fn")).alias("_b")
    )
    return pick.select(
        *group,
        F.col("_b.threshold").alias("threshold"),
        F.col("_b.cost").alias("cost"),
        F.col("_b.tp").alias("tp"),
        F.col("_b.fp").alias("fp"),
        F.col("_b.fn").alias("fn"),
        ratio_or_zero(F.col("_b.tp"), F.col("_b.tp") + F.col("_b.fp")).alias("precision"),
        ratio_or_zero(F.col("_b.tp"), F.col("_b.tp") + F.col("_b.fn")).alias("recall"),
    )


def best_f1_of(curve: DataFrame, group: list[str]) -> DataFrame:
    """Highest-F1 row per group; ties go to the highest threshold."""
    pick = curve.withColumn("f1", f1_score("tp", "fp", "fn")).groupBy(*group).agg(
        F.max(F.struct("f1", "threshold", "cost", "tp", "fp", "fn")).alias("_b")
    )
    return pick.select(*group, *[F.col(f"_b.{c}").alias(c) for c in ["threshold", "f1", "cost", "tp", "fp", "fn"]])


def pr_auc_of(curve: DataFrame, group: list[str]) -> DataFrame:
    """Step-wise average precision: Σ (R_k - R_{k-1}) P_k over distinct scores; NULL without fraud."""
    finite = curve.where(F.col("threshold") != F.lit(INF))
    terms = finite.select(
        *group, "P",
        (F.col("n_fraud") * (F.col("tp") / (F.col("tp") + F.col("fp")))).alias("_term"),
    )
    return terms.groupBy(*group).agg(
        F.when(F.max("P") > 0, F.sum("_term") / F.max("P")).alias("pr_auc")
    )


def roc_auc_of(curve: DataFrame, group: list[str]) -> DataFrame:
    """Area under ROC with tied scores averaged; NULL when a class is empty."""
    terms = curve.select(
        *group, "P", "N",
        (F.col("n_legit").cast("double") * (2 * F.col("tp") - F.col("n_fraud")) / 2.0).alias("_term"),
    )
    return terms.groupBy(*group).agg(
        F.when((F.max("P") > 0) & (F.max("N") > 0), F.sum("_term") / (F.max("P").cast("double") * F.max("N")))
        .alias("roc_auc")
    )


def pr_curve_of(curve: DataFrame, group: list[str]) -> DataFrame:
    finite = curve.where(F.col("threshold") != F.lit(INF))
    return finite.select(
        *group, "threshold",
        ratio_or_zero("tp", F.col("tp") + F.col("fp")).alias("precision"),
        ratio_or_zero("tp", "P").alias("recall"),
    )


def evaluation_of(scored: DataFrame, group: list[str], fp_cost: float = FALSE_POSITIVE_COST) -> DataFrame:
    """Sizes, AUCs, best-cost and best-F1 points, flag-nothing cost and saving per group."""
    spark = scored.sparkSession
    curve = materialize(spark, cost_curve_of(scored, group, fp_cost), "curve")
    sizes = curve.where(F.col("threshold") == F.lit(INF)).select(
        *group, (F.col("P") + F.col("N")).alias("n"), F.col("P").alias("n_fraud"),
        F.col("cost").alias("flag_nothing_cost"),
    )
    best = best_cost_of(curve, group).select(
        *group, F.col("threshold").alias("cost_threshold"), "cost",
        F.col("precision").alias("cost_precision"), F.col("recall").alias("cost_recall"),
    )
    f1 = best_f1_of(curve, group).select(*group, F.col("threshold").alias("f1_threshold"), "f1")
    out = (
        sizes.join(pr_auc_of(curve, group), group)
        .join(roc_auc_of(curve, group), group)
        .join(best, group)
        .join(f1, group)
    )
    return out.select(
        *group, "n", "n_fraud", "pr_auc", "roc_auc", "cost_threshold", "cost", "cost_precision",
        "cost_recall", "f1_threshold", "f1", "flag_nothing_cost",
        F.when(F.col("n_fraud") > 0, 1 - F.col("cost") / F.col("flag_nothing_cost")).alias("saving"),
    )

