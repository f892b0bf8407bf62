"""What large jobs send between tasks: only what they use, and nothing that a row can work out alone."""

from pyspark.sql import functions as F

from cardwatch.models import explain
from cardwatch.operators.history import card_history
from cardwatch.plans.features import MODEL_FEATURES
from cardwatch.sources.load import transactions


def plan_of(rows) -> str:
    return rows._jdf.queryExecution().optimizedPlan().toString()


def test_copies_of_lines_are_dropped_without_columns_that_are_not_used(spark, sf001):
    used = plan_of(transactions(spark, sf001).select("trans_num", "amt"))
    aggregate = next(line for line in used.splitlines() if "Aggregate [file_name" in line)
    assert "amt" in aggregate and "street" not in aggregate and "merchant" not in aggregate


def test_history_sends_each_transaction_twice_and_adds_its_probes_there(spark):
    rows = spark.sql("SELECT 1L AS cc_num, 'a' AS trans_num, 2.5D AS amt, 'food' AS category, TIMESTAMP_NTZ '2020-01-01' AS trans_ts")
    plan = plan_of(card_history(rows.union(rows), ["trans_ts"])).splitlines()
    sent = next(i for i, line in enumerate(plan) if "RepartitionByExpression" in line)
    generated = [i for i, line in enumerate(plan) if "Generate inline" in line]
    assert generated[0] < sent < generated[1]


def test_factors_and_facts_need_no_shuffle(spark):
    numbers = [F.lit(float(i)).alias(f) for i, f in enumerate(MODEL_FEATURES) if f != "category"]
    credits = [F.lit(float(f == "amt") - 2.0 * (f == "distance_km")).alias(f"c_{f}") for f in MODEL_FEATURES]
    rows = explain.with_factor_facts(spark.range(3).select("id", F.lit("food").alias("category"), *numbers, *credits), n=2)
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
    found = [(f["rank"], f["factor"], f["value"], f["direction"]) for f in rows.first()["factors"]]
    assert found == [(1, "distance", -2.0, "away from fraud"), (2, "amount", 1.0, "toward fraud")]
    assert rows.first()["factors"][0]["fact"] == "The merchant is 8 km from the card holder's home."
