"""Per-row explanations: additive contributions, factor groups, facts, notes and prompts.

Contributions come from the saved models (:mod:`cardwatch.models.saved`); with the
base value they add up to a row's log-odds.

Facts, notes and prompts are string templates over the feature row, built
with Spark's string and higher-order array functions.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.scalars import logit, sigmoid
from cardwatch.models.train import NULLABLE
from cardwatch.plans.features import MODEL_FEATURES, NUMERIC_FEATURES

# Factor groups in display order, with the model features each one sums.
FACTOR_GROUPS = [
    ("amount", ["amt", "log_amt"]),
    ("time_of_day", ["hour", "is_night"]),
    ("day_of_week", ["day_of_week"]),
    ("category", ["category"]),
    ("amount_vs_card_average", ["amt_to_card_avg_ratio"]),
    ("card_average_amount", ["card_avg_amt_prior"]),
    ("card_spend_24h", ["card_amt_sum_24h"]),
    ("card_txns_1h", ["card_txn_count_1h"]),
    ("card_txns_24h", ["card_txn_count_24h"]),
    ("card_txns_7d", ["card_txn_count_7d"]),
    ("time_since_last", ["secs_since_last_txn"]),
    ("new_category", ["is_new_category_for_card"]),
    ("card_history_depth", ["card_txn_number"]),
    ("distance", ["distance_km"]),
    ("city_size", ["log_city_pop"]),
    ("age", ["age_at_txn"]),
]
PROTECTED_GROUPS = {"age"}


def linear_layout(model: PipelineModel) -> list[str]:
    """Source feature of every column of the linear model's input vector, in order."""
    indexer = model.stages[0]
    n_categories = len(indexer.labels) + 1  # one extra slot for unseen categories
    return list(NUMERIC_FEATURES) + list(NULLABLE) + ["category"] * n_categories


def contributions_long(wide: DataFrame, base: float) -> DataFrame:
    """(trans_num, feature, contribution, base_value): one row per model feature."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"c_{f}").alias("contribution")) for f in MODEL_FEATURES])
    return wide.select("trans_num", F.inline(pairs), F.lit(base).alias("base_value"))


def additivity_of(wide: DataFrame, base: float) -> DataFrame:
    total = sum((F.col(f"c_{f}") for f in MODEL_FEATURES), F.lit(base))
    err = F.abs(sigmoid(total) - F.col("score"))
    return wide.agg(F.count(F.lit(1)).alias("rows"), F.max(err).alias("max_error")).withColumn(
        "ok", F.col("max_error") <= 1e-6
    )


def factor_values(wide: DataFrame) -> DataFrame:
    """Per row: factor groups as an array of (group_no, factor, value)."""
    groups = F.array(*[
        F.struct(F.lit(i).alias("group_no"), F.lit(name).alias("factor"),
                 sum((F.col(f"c_{f}") for f in feats[1:]), F.col(f"c_{feats[0]}")).alias("value"))
        for i, (name, feats) in enumerate(FACTOR_GROUPS)
    ])
    return wide.withColumn("factors", groups)


def ranked_factors(n: int = 5, exclude_protected: bool = True) -> F.Column:
    """The n strongest of a row's ``factors`` by |value| (ties by group order), strongest first.

    Ranked inside each row by sorting its factor array: no shuffle.
    """
    factors = F.col("factors")
    if exclude_protected:
        factors = F.filter(factors, lambda f: ~f["factor"].isin(*PROTECTED_GROUPS))
    return F.slice(
        F.sort_array(F.transform(factors, lambda f: F.struct(
            (-F.abs(f["value"])).alias("_key"), f["group_no"].alias("group_no"), f["factor"].alias("factor"),
            f["value"].alias("value"),
        ))), 1, n,
    )


def top_factors_of(wide: DataFrame, n: int = 5, exclude_protected: bool = True) -> DataFrame:
    """One row per transaction and strongest factor group, with direction."""
    return (
        factor_values(wide)
        .select("trans_num", F.posexplode(ranked_factors(n, exclude_protected)).alias("_pos", "f"))
        .select(
            "trans_num", (F.col("_pos") + 1).cast("int").alias("rank"), F.col("f.factor").alias("factor"),
            F.col("f.value").alias("value"),
            F.when(F.col("f.value") > 0, "toward fraud").otherwise("away from fraud").alias("direction"),
        )
    )


def decision_reasons(wide: DataFrame) -> DataFrame:
    """What speaks for and against each decision (needs contributions, score and flagged): never 'block'.

    Reasons are the first three factors that point with the decision or, when none does, the first three of all.
    """
    points_with = lambda f: (f["value"] > 0) == F.col("flagged")
    ranked = factor_values(wide).withColumn("ranked", ranked_factors())
    fitting = F.filter("ranked", points_with)
    reasons = F.slice(F.when(F.size(fitting) > 0, fitting).otherwise(F.col("ranked")), 1, 3)
    return ranked.select(
        "trans_num", "score",
        F.when(F.col("flagged"), "flagged").otherwise("approved").alias("decision"),
        F.transform(reasons, lambda f: f["factor"]).alias("reasons"),
        F.try_element_at(F.filter("ranked", lambda f: ~points_with(f)), F.lit(1))["factor"].alias("counter_reason"),
        F.when(F.col("flagged"), "review").otherwise("approve").alias("recommended_action"),
    )


def waterfall_of(top: DataFrame, wide: DataFrame, base: float) -> DataFrame:
    """Base, top factors, the rest, and the final log-odds, as ordered steps per row."""
    score_logit = wide.select("trans_num", logit("score").alias("_final"))
    sums = top.groupBy("trans_num").agg(F.sum("value").alias("_top"), F.max("rank").alias("_k"))
    steps_top = top.select("trans_num", F.col("rank").alias("step"), F.col("factor").alias("label"), "value")
    head = score_logit.select("trans_num", F.lit(0).alias("step"), F.lit("base").alias("label"), F.lit(base).alias("value"))
    tail = score_logit.join(sums, "trans_num", "left").select(
        "trans_num",
        F.inline(F.array(
            F.struct((F.coalesce("_k", F.lit(0)) + 1).alias("step"), F.lit("other factors").alias("label"),
                     (F.col("_final") - F.lit(base) - F.coalesce("_top", F.lit(0.0))).alias("value")),
            F.struct((F.coalesce("_k", F.lit(0)) + 2).alias("step"), F.lit("score").alias("label"),
                     F.col("_final").alias("value")),
        )),
    )
    return head.unionByName(steps_top).unionByName(tail).select(
        "trans_num", F.col("step").cast("int").alias("step"), "label", "value"
    )


# ------------------------------------------------------------------ facts and notes


def _money(c) -> F.Column:
    return F.concat(F.lit("$"), F.format_number(c, 2))


def fact_text(factor: F.Column) -> F.Column:
    """One plain-language sentence per factor group, from the row's feature values."""
    hours = F.col("secs_since_last_txn") / 3600.0
    return (
        F.when(factor == "amount", F.concat(F.lit("The amount is "), _money("amt"), F.lit(".")))
        .when(factor == "time_of_day", F.concat(
            F.lit("It happened at "), F.lpad(F.col("hour").cast("string"), 2, "0"), F.lit(":00"),
            F.when(F.col("is_night") == 1, F.lit(", at night.")).otherwise(F.lit(", during the day."))))
        .when(factor == "day_of_week", F.concat(F.lit("It happened on "), F.element_at(
            F.array(*[F.lit(d) for d in ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]]),
            F.col("day_of_week").cast("int")), F.lit(".")))
        .when(factor == "category", F.concat(F.lit("The merchant category is "), F.col("category"), F.lit(".")))
        .when(factor == "amount_vs_card_average", F.when(
            F.col("amt_to_card_avg_ratio").isNull(), F.lit("The card has no earlier amounts to compare with.")
        ).otherwise(F.concat(F.lit("The amount is "), F.format_number("amt_to_card_avg_ratio", 1),
                             F.lit(" times the card's average."))))
        .when(factor == "card_average_amount", F.when(
            F.col("card_avg_amt_prior").isNull(), F.lit("The card has no earlier transactions.")
        ).otherwise(F.concat(F.lit("The card's average earlier amount is "), _money("card_avg_amt_prior"), F.lit("."))))
        .when(factor == "card_spend_24h", F.concat(F.lit("The card spent "), _money("card_amt_sum_24h"),
                                                  F.lit(" in the previous 24 hours.")))
        .when(factor == "card_txns_1h", F.concat(F.lit("The card made "), F.col("card_txn_count_1h").cast("long").cast("string"),
                                                F.lit(" transactions in the previous hour.")))
        .when(factor == "card_txns_24h", F.concat(F.lit("The card made "), F.col("card_txn_count_24h").cast("long").cast("string"),
                                                 F.lit(" transactions in the previous 24 hours.")))
        .when(factor == "card_txns_7d", F.concat(F.lit("The card made "), F.col("card_txn_count_7d").cast("long").cast("string"),
                                                F.lit(" transactions in the previous 7 days.")))
        .when(factor == "time_since_last", F.when(
            F.col("secs_since_last_txn").isNull(), F.lit("This is the first transaction seen on the card.")
        ).otherwise(F.concat(F.lit("The previous transaction was "), F.format_number(hours, 1),
                             F.lit(" hours earlier."))))
        .when(factor == "new_category", F.when(
            F.col("is_new_category_for_card") == 1, F.lit("The card has not bought in this category before.")
        ).otherwise(F.lit("The card has bought in this category before.")))
        .when(factor == "card_history_depth", F.concat(F.lit("The card has "), F.col("card_txn_number").cast("long").cast("string"),
                                                      F.lit(" earlier transactions.")))
        .when(factor == "distance", F.concat(F.lit("The merchant is "), F.format_number("distance_km", 0),
                                            F.lit(" km from the card holder's home.")))
        .when(factor == "city_size", F.concat(F.lit("The card holder's town has about "),
                                             F.format_number(F.expm1("log_city_pop"), 0), F.lit(" inhabitants.")))
        .when(factor == "age", F.lit("The card holder's age group is part of the model input."))
    )


def with_factor_facts(wide: DataFrame, n: int = 5, exclude_protected: bool = True) -> DataFrame:
    """Rows with their top ``factors`` in rank order, each with direction and fact sentence.

    Needs contributions and model features; all of it is worked out inside each row, without a shuffle.
    """
    facts = F.transform(ranked_factors(n, exclude_protected), lambda f, i: F.struct(
        (i + 1).cast("int").alias("rank"), f["factor"].alias("factor"), f["value"].alias("value"),
        F.when(f["value"] > 0, "toward fraud").otherwise("away from fraud").alias("direction"),
        fact_text(f["factor"]).alias("fact"),
    ))
    return factor_values(wide).withColumn("factors", facts)


def fallback_note_of(decided: DataFrame, max_reasons: int = 3) -> DataFrame:
    """Deterministic note per decided row (needs score, threshold, flagged, factors): never 'block'.

    Reasons are the strongest factors that point with the decision or, when none does, the strongest of all.
    """
    fitting = F.filter("factors", lambda f: (f["direction"] == "toward fraud") == F.col("flagged"))
    fitting = F.when(F.size(fitting) > 0, fitting).otherwise(F.col("factors"))
    reasons = F.slice(F.transform(fitting, lambda f: f["fact"]), 1, max_reasons)
    flagged = F.col("flagged")
    summary = F.when(flagged, F.concat(
        F.lit("Flagged for review: the fraud score "), F.format_number("score", 3),
        F.lit(" reaches the alert threshold "), F.format_number("threshold", 3), F.lit(". "),
        F.array_join(reasons, " "),
    )).otherwise(F.concat(
        F.lit("Approved: the fraud score "), F.format_number("score", 3),
        F.lit(" is below the alert threshold "), F.format_number("threshold", 3), F.lit(". "),
        F.array_join(reasons, " "),
    ))
    return decided.select(
        "trans_num", "score", "threshold", "flagged",
        F.when(flagged, F.lit("review")).otherwise(F.lit("approve")).alias("recommended_action"),
        summary.alias("summary"),
        reasons.alias("key_reasons"),
        F.lit("fallback").alias("explanation_source"),
    )


def prompt_of(decided: DataFrame) -> DataFrame:
    """Facts-only prompt text for an external note writer."""
    facts = F.transform("factors", lambda f: F.concat(F.lit("- "), f["fact"], F.lit(" ("), f["direction"], F.lit(")")))
    text = F.concat_ws(
        "\n",
        F.lit("Write a short note for a fraud analyst using only the facts below."),
        F.concat(F.lit("Decision: "), F.when(F.col("flagged"), "flagged").otherwise("approved")),
        F.concat(F.lit("Score: "), F.format_number("score", 3)),
        F.concat(F.lit("Threshold: "), F.format_number("threshold", 3)),
        F.lit("Facts:"),
        F.array_join(facts, "\n"),
    )
    return decided.select("trans_num", text.alias("prompt"))
