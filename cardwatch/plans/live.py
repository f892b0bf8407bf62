"""Live scoring with the registry's champion: request stream, batches of requests, replay of known transactions.

All three send requests through the keyed card stream, which computes each request's history
features from the card's state and then records it, and score them with the champion's saved
model at its registered threshold.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch.functions.scalars import epoch_micros
from cardwatch.models import saved
from cardwatch.models.store import Registry
from cardwatch.operators.prefix import running_totals
from cardwatch.plans.features import static_feature_columns
from cardwatch.plans.state import card_feature_stream, card_state
from cardwatch.session import materialize, run_dir
from cardwatch.sources.load import transactions
from cardwatch.sources.requests import parse_requests, rejected_requests, valid_requests
from cardwatch.sources.tables import read_table
from cardwatch.streaming.arrivals import in_arrival_order
from cardwatch.streaming.card_state import HISTORY_FEATURES, card_state_of

#: How many of a stream's latest progress reports Spark keeps; they are collected every second.
KEPT_REPORTS = "spark.sql.streaming.numRecentProgressUpdates", "1000"


@dataclass(frozen=True)
class Scorer:
    """A model version with its threshold."""

    models: dict
    threshold: float


def champion(spark: SparkSession, models_dir: str, threshold: float | None = None) -> Scorer:
    """The champion's saved model; ``threshold`` replaces the registered one."""
    versions = read_table(spark, models_dir, "model_versions")
    threshold = saved.champion_threshold(versions) if threshold is None else threshold
    return Scorer(saved.saved_models(spark, models_dir, [saved.champion_version(versions)]), float(threshold))


def run_scoring(spark: SparkSession, requests: DataFrame, state: DataFrame, scorer: Scorer, out: str) -> list[tuple]:
    """Score a stream of valid requests into ``out``/scored, and wait until all that has arrived is done.

    A later call with the same folder goes on from its checkpoint: the sink's log lets each row in once.
    Returns number, start, rows and duration (ms) of each micro-batch that had rows.
    """
    found = card_feature_stream(spark, requests, state)
    rows = found.select("request_id", "trans_num", "status", "recorded", *static_feature_columns(), *HISTORY_FEATURES)
    scored = saved.scored(rows, ["request_id", "trans_num", "status", "recorded"], scorer.models)
    score = F.when(F.col("status") != "rejected_out_of_order", F.col("score"))
    flagged = score >= scorer.threshold
    decided = scored.select(
        "request_id", "trans_num", "status", "recorded", score.alias("score"), F.lit(scorer.threshold).alias("threshold"),
        flagged.alias("flagged"), F.when(flagged, "flagged").when(~flagged, "approved").alias("decision"),
    )
    name, most = KEPT_REPORTS
    before = spark.conf.get(name)
    spark.conf.set(name, most)
    try:
        return _micro_batches(
            decided.writeStream.format("parquet").option("path", os.path.join(out, "scored"))
            .option("checkpointLocation", os.path.join(out, "checkpoint")).trigger(availableNow=True).start()
        )
    finally:
        spark.conf.set(name, before)


def _micro_batches(query: StreamingQuery) -> list[tuple]:
    """Wait for the end of ``query``, and collect its reports meanwhile, since Spark drops the early ones of a long run."""
    found, ended = {}, False
    while not ended:
        ended = query.awaitTermination(1)
        found |= {p.batchId: (p.batchId, p.timestamp, p.numInputRows, p.batchDuration) for p in query.recentProgress if p.numInputRows}
    return list(found.values())


def _score_requests(spark: SparkSession, data_dir: str, scorer: Scorer, out: str) -> list[tuple]:
    state = materialize(spark, card_state(spark, data_dir), "state")
    parsed = parse_requests(in_arrival_order(read_table(spark, data_dir, "txn_requests"), os.path.join(out, "arrived")))
    refused = (
        rejected_requests(parsed).writeStream.format("parquet").option("path", os.path.join(out, "quarantine"))
        .option("checkpointLocation", os.path.join(out, "checkpoint_quarantine")).trigger(availableNow=True).start()
    )
    batches = run_scoring(spark, valid_requests(parsed), state, scorer, out)
    refused.awaitTermination()
    return batches


def stream_scoring(
    spark: SparkSession, data_dir: str, threshold: float | None = None, out: str | None = None, registry: Registry | None = None
) -> DataFrame:
    """Score and decide every valid request as it arrives; invalid ones go to a quarantine.

    The champion is that of ``registry`` or, without one, of the given versions;
    ``threshold`` replaces its registered one.  A run that was stopped goes on where it
    was when it is given the same folder ``out``.  The counts of the stream are written beside the scores.
    """
    out = out or run_dir(spark, "stream_scoring")
    _score_requests(spark, data_dir, champion(spark, registry.current() if registry else data_dir, threshold), out)
    scored = spark.read.parquet(os.path.join(out, "scored"))
    scored.groupBy("status").agg(F.count("*").alias("requests"), F.count_if("recorded").alias("recorded")).write.mode("overwrite").json(
        os.path.join(out, "state_summary")
    )
    return scored


def stream_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, duration and rows per second of each micro-batch of the live scoring stream."""
    rows = _score_requests(spark, data_dir, champion(spark, data_dir), run_dir(spark, "stream_latency"))
    batches = spark.createDataFrame(rows, "batch_id long, started_at string, requests long, duration_ms long")
    return batches.select(
        "batch_id", F.to_timestamp("started_at").alias("started_at"), "requests", "duration_ms",
        (F.col("requests") * 1000 / F.greatest("duration_ms", F.lit(1))).alias("requests_per_second"),
    )


def score_request_batches(spark: SparkSession, data_dir: str, batch_size: int = 1_000) -> DataFrame:
    """Score requests in batches: each in time order, results in input order, an error for each bad item.

    Batches are cut from the requests in order of arrival.  A card's history carries on from one
    batch to the next, and a bad item never stops its batch.
    """
    out = run_dir(spark, "request_batches")
    arrived = read_table(spark, data_dir, "txn_requests").select(
        "request_id", "body", epoch_micros("received_at").alias("arrival"), F.lit(1).cast("long").alias("n")
    )
    place = F.col("n_cum") - 1
    numbered = running_totals(arrived, [], "arrival", ["n"], tiebreak="request_id").select(
        "request_id", "body", F.floor(place / batch_size).alias("batch"), (place % batch_size).alias("place")
    )
    parsed = materialize(spark, parse_requests(numbered), "numbered_requests")
    valid = F.size("reasons") == 0
    # The turn of a valid item over all batches; cards see their items in this order.
    turn = F.col("batch") * batch_size + F.row_number().over(Window.partitionBy("batch").orderBy("trans_ts", "place"))
    turns = materialize(spark, parsed.where(valid).withColumn("turn", turn), "request_turns")
    ordered = turns.withColumns({"request_id": F.col("turn"), "received_at": F.timestamp_micros("turn")})
    stream = in_arrival_order(valid_requests(ordered), os.path.join(out, "turns"))
    run_scoring(spark, stream, materialize(spark, card_state(spark, data_dir), "state"), champion(spark, data_dir), out)

    scored = spark.read.parquet(os.path.join(out, "scored")).withColumnRenamed("request_id", "turn").drop("trans_num")
    results = parsed.join(turns.select("request_id", "turn"), "request_id", "left").join(scored, "turn", "left")
    late = F.col("status") == "rejected_out_of_order"
    results.select(
        "request_id", (F.col("batch") + 1).alias("batch_no"), (F.col("place") + 1).cast("int").alias("position"),
        F.when(valid, F.col("trans_num")).alias("trans_num"), F.when(~valid, "invalid").when(late, "out_of_order").alias("error"),
        "score", "flagged", F.when(~late, F.col("status") == "duplicate").alias("duplicate"), F.when(~late, F.col("recorded")).alias("recorded"),
    ).orderBy("batch_no", "position").write.parquet(os.path.join(out, "results"))
    return spark.read.parquet(os.path.join(out, "results"))


def as_requests(txns: DataFrame) -> DataFrame:
    """Transactions as the request bodies that the live service would get, received at their own time."""
    text = ["trans_ts", "dob"]
    fields = ["trans_num", "cc_num", "trans_ts", "amt", "category", "dob", "city_pop", "lat", "long", "merch_lat", "merch_long"]
    body = F.to_json(F.struct(*[F.col(f).cast("string").alias(f) if f in text else F.col(f) for f in fields]))
    return txns.select(F.lit(0).cast("long").alias("request_id"), F.col("trans_ts").cast("timestamp").alias("received_at"), body.alias("body"))


def replay_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send every test transaction through the live scoring stream, and compare results with the labels.

    Cards start from their state after the train rows.
    """
    out = run_dir(spark, "replay")
    txns = materialize(spark, transactions(spark, data_dir), "transactions")
    state = materialize(spark, card_state_of(txns.where("source = 'train'")), "state")
    test = txns.where("source = 'test'")
    sent = in_arrival_order(as_requests(test), os.path.join(out, "requests"))
    run_scoring(spark, valid_requests(parse_requests(sent)), state, champion(spark, data_dir), out)

    refused = parse_requests(as_requests(test)).where(F.size("reasons") > 0).select("trans_num", F.lit("invalid").alias("refused"))
    scored = spark.createDataFrame([], "trans_num string, status string, score double, flagged boolean")
    if test.limit(1).count():
        scored = spark.read.parquet(os.path.join(out, "scored")).select(*scored.columns)
    fraud = F.col("is_fraud") == 1
    outcome = (
        F.when(F.col("flagged") & fraud, "tp").when(F.col("flagged"), "fp").when(~F.col("flagged") & fraud, "fn").when(~F.col("flagged"), "tn")
    )
    results = test.select("trans_num", "trans_ts", "is_fraud").join(scored, "trans_num", "left").join(refused, "trans_num", "left")
    results = materialize(spark, results.select(
        "trans_num", "trans_ts", "is_fraud", F.coalesce("refused", "status").alias("status"), "score", "flagged", outcome.alias("outcome")
    ), "replay_results")
    count = lambda *kinds: F.count_if(F.col("outcome").isin(*kinds))
    results.agg(
        F.count("*").alias("sent"), F.count_if(F.col("status") == "scored").alias("scored"), F.count_if(F.col("status") != "scored").alias("errors"),
        F.try_divide(count("tp"), count("tp", "fn")).alias("recall"), F.try_divide(count("tp"), count("tp", "fp")).alias("precision"),
    ).write.json(os.path.join(out, "summary"))
    return results
