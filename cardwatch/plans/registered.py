"""Jobs with the saved models of registered versions: scores, contributions and reasons of decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.models import explain, saved
from cardwatch.plans.features import MODEL_FEATURES, stored_features
from cardwatch.plans.registry import latest_per_family
from cardwatch.sources.tables import read_table

BOOSTED_FAMILIES = ["boost_depth", "boost_leaves"]


def thresholds(spark: SparkSession, data_dir: str) -> dict[str, float | None]:
    """The registered threshold of each version."""
    return {r["version"]: r["threshold"] for r in read_table(spark, data_dir, "model_versions").select("version", "threshold").collect()}


def reaches_threshold(registered: dict[str, float | None]) -> F.Column:
    """Whether ``score`` reaches the threshold of ``version``; null for a version without one."""
    known = [F.lit(x) for version, value in registered.items() if value is not None for x in (version, float(value))]
    return F.col("score") >= F.create_map(*known)[F.col("version")] if known else F.lit(None).cast("boolean")


def score_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every transaction with every registered version, and flag it by the version's threshold."""
    registered = thresholds(spark, data_dir)
    models = saved.saved_models(spark, data_dir, list(registered))
    rows = saved.scored(stored_features(spark, data_dir), ["trans_num"], models)
    return rows.select("version", "trans_num", "score", reaches_threshold(registered).alias("flagged"))


def tree_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapley values of the model features for the newest version of both boosted families."""
    newest = latest_per_family(spark, data_dir).where(F.col("family").isin(BOOSTED_FAMILIES))
    models = saved.saved_models(spark, data_dir, [r["version"] for r in newest.collect()])
    wide = saved.explained(stored_features(spark, data_dir), ["trans_num"], models)
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"c_{f}").alias("contribution")) for f in MODEL_FEATURES])
    return wide.select("version", "trans_num", F.inline(pairs), "base_value").select(
        "version", "trans_num", "feature", "contribution", "base_value"
    )


def explain_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reasons for and against the champion's decision on every transaction, and the action to take."""
    version = saved.champion_version(read_table(spark, data_dir, "model_versions"))
    models = saved.saved_models(spark, data_dir, [version])
    wide = saved.explained(stored_features(spark, data_dir), ["trans_num"], models)
    decided = wide.withColumn("flagged", reaches_threshold(thresholds(spark, data_dir)))
    return explain.decision_reasons(decided)
