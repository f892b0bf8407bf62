"""Model training, thresholding, registration and scoring with Spark ML.

Three families are fitted on the train split with fraud rows weighted
legit/fraud, scored on validation, and given the minimum-cost threshold of
their own validation scores:

* ``logreg``       — median imputation + missing indicators, standard scaling,
                     one-hot category, weighted logistic regression;
* ``boost_depth``  — gradient-boosted trees, deeper trees, fewer rounds;
* ``boost_leaves`` — gradient-boosted trees, shallow trees, more rounds.

Spark's tree learners reject missing values, so the three nullable history
features get an indicator column and a sentinel below their range.  Test
rows are never read by training.
"""

from __future__ import annotations

import json
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.scalars import FALSE_POSITIVE_COST
from cardwatch.operators import curves as C
from cardwatch.plans.features import NUMERIC_FEATURES, stored_features
from cardwatch.session import shared_root
from cardwatch.sources.storage import exists, fingerprint, write_text
from cardwatch.sources.tables import table_path

FAMILIES = ["logreg", "boost_depth", "boost_leaves"]
NULLABLE = ["card_avg_amt_prior", "amt_to_card_avg_ratio", "secs_since_last_txn"]
SENTINEL = -1.0
SEED = 42

DEFAULT_PARAMS = {
    "logreg": {"reg_c": 1.0, "max_iter": 100},
    "boost_depth": {"max_depth": 6, "n_estimators": 40, "learning_rate": 0.1, "subsample": 0.8},
    "boost_leaves": {"max_depth": 3, "n_estimators": 80, "learning_rate": 0.1, "subsample": 0.8},
}


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with their split, from the table that all jobs share."""
    return stored_features(spark, data_dir).drop("month")


def with_indicators(df: DataFrame) -> DataFrame:
    """Numeric model inputs as doubles, plus a missing indicator per nullable feature."""
    return df.select(
        "*",
        *[F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in NULLABLE],
    ).select(
        *[F.col(c) for c in df.columns if c not in NUMERIC_FEATURES],
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES],
        *[f"{c}_missing" for c in NULLABLE],
    )


def class_weight_column(train: DataFrame) -> tuple[DataFrame, float]:
    """Weight legit rows 1 and fraud rows legit/fraud; fails when a class is empty."""
    counts = train.agg(F.count_if(F.col("is_fraud") == 1).alias("f"), F.count_if(F.col("is_fraud") != 1).alias("l")).first()
    if not counts["f"] or not counts["l"]:
        raise ValueError("training split needs both classes")
    ratio = counts["l"] / counts["f"]
    return train.withColumn("weight", F.when(F.col("is_fraud") == 1, F.lit(ratio)).otherwise(F.lit(1.0))), ratio


def input_stages(family: str) -> list:
    """What turns a family's input rows into feature vectors; no parameter of a model changes it."""
    indexer = StringIndexer(inputCol="category", outputCol="category_idx", handleInvalid="keep")
    indicators = [f"{c}_missing" for c in NULLABLE]
    if family == "logreg":
        imputer = Imputer(strategy="median", inputCols=NULLABLE, outputCols=[f"{c}_imp" for c in NULLABLE],
                          relativeError=0.0001)
        onehot = OneHotEncoder(inputCols=["category_idx"], outputCols=["category_vec"], handleInvalid="keep",
                               dropLast=False)
        numeric = [f"{c}_imp" if c in NULLABLE else c for c in NUMERIC_FEATURES]
        assemble = VectorAssembler(inputCols=numeric + indicators + ["category_vec"], outputCol="raw_features",
                                   handleInvalid="keep")
        scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
        return [indexer, imputer, onehot, assemble, scaler]
    assemble = VectorAssembler(inputCols=NUMERIC_FEATURES + indicators + ["category_idx"], outputCol="features",
                               handleInvalid="keep")
    return [indexer, assemble]


def learner(family: str, params: dict | None = None, seed: int = SEED) -> LogisticRegression | GBTClassifier:
    """The family's estimator over feature vectors, labels and weights."""
    p = {**DEFAULT_PARAMS[family], **(params or {})}
    if family == "logreg":
        return LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                                  regParam=1.0 / (p["reg_c"] * 1000.0), maxIter=int(p["max_iter"]), standardization=False)
    return GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight", seed=seed,
                         maxDepth=int(p["max_depth"]), maxIter=int(p["n_estimators"]), stepSize=float(p["learning_rate"]),
                         subsamplingRate=float(p["subsample"]), maxBins=64)


def pipeline_for(family: str, params: dict | None = None, seed: int = SEED) -> Pipeline:
    return Pipeline(stages=[*input_stages(family), learner(family, params, seed)])


def model_input(rows: DataFrame) -> DataFrame:
    """Rows ready for a pipeline: sentinel-filled history features (trees) and the label."""
    x = with_indicators(rows).withColumn("label", F.col("is_fraud").cast("double"))
    return x


def tree_ready(x: DataFrame) -> DataFrame:
    return x.fillna(SENTINEL, NULLABLE)


def family_input(family: str, rows: DataFrame) -> DataFrame:
    """Rows ready for the family's pipeline."""
    x = model_input(rows)
    return x if family == "logreg" else tree_ready(x)


def fit(family: str, train: DataFrame, params: dict | None = None, seed: int = SEED) -> PipelineModel:
    weighted, _ = class_weight_column(train)
    return pipeline_for(family, params, seed).fit(family_input(family, weighted))


def with_score(scored: DataFrame) -> DataFrame:
    return scored.withColumn("score", vector_to_array("probability")[1])


def score(model: PipelineModel, family: str, rows: DataFrame) -> DataFrame:
    """Rows with ``score`` = probability of fraud."""
    return with_score(model.transform(family_input(family, rows)))


def model_store(spark: SparkSession, data_dir: str) -> str:
    """Folder of trained models for one input data set (reused by later jobs on the same data)."""
    return os.path.join(shared_root(spark), "cardwatch", "models", fingerprint(spark, table_path(data_dir, "card_txns")))


def fit_or_load(spark: SparkSession, data_dir: str, family: str, rows: DataFrame | None = None) -> PipelineModel:
    """The family's model for this data, trained on the train split on first use and saved."""
    path = os.path.join(model_store(spark, data_dir), family)
    if exists(spark, os.path.join(path, "metadata.json")):
        return PipelineModel.load(os.path.join(path, "model"))
    rows = rows if rows is not None else split_rows(spark, data_dir)
    model = fit(family, rows.where(F.col("split") == "train"))
    model.write().overwrite().save(os.path.join(path, "model"))
    meta = {"family": family, "params": DEFAULT_PARAMS[family], "seed": SEED, "data": os.path.basename(os.path.dirname(path))}
    write_text(spark, os.path.join(path, "metadata.json"), json.dumps(meta))
    return model


def validation_tags(scored_val: DataFrame) -> DataFrame:
    """Threshold (minimum validation cost) and validation metrics of each version's scored rows."""
    return C.evaluation_of(scored_val.select("version", "y", "score", "amt"), ["version"], FALSE_POSITIVE_COST).select(
        "version", F.col("cost_threshold").alias("threshold"), F.col("pr_auc").alias("val_pr_auc"),
        F.col("roc_auc").alias("val_roc_auc"), F.col("cost_precision").alias("val_precision"),
        F.col("cost_recall").alias("val_recall"), F.col("cost").alias("val_cost"),
    )


def check_tuned_params(tuned: dict, current_checksum: str) -> dict:
    """Tuned parameters are used only when they were found on the same data."""
    if tuned.get("data_checksum") != current_checksum:
        raise ValueError("tuned parameters were found on different data; refusing to use them")
    return tuned["params"]
