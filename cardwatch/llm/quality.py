"""Text quality from heuristic labellers that overlap and disagree.

Each labeller votes good, bad or nothing on a text.  Expectation-maximisation over the counts of
all vote patterns estimates how often each labeller votes which way on good and on bad texts, and
so how likely a text with given votes is good.  These posterior labels train a linear scorer on
hashed features, which judges every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.features import summed, trigrams
from cardwatch.llm.words import words_of
from cardwatch.session import materialize, ship_package
from cardwatch.sources.tables import read_table

BITS = 11
#: About so many rows, chosen by a hash of their id, train the scorer.
SAMPLE_ROWS = 4_000
#: Brings the shares of trigrams in a text to about the size of the other features.
SCALE = 50
GOOD, BAD, NONE = 1, 0, 2
LABELLERS = ("repeats words", "few distinct words", "capitals", "symbols", "symbol words", "word length")
_SYMBOL, _CAPITAL, _LETTER = np.zeros((3, 256), bool)
_SYMBOL[list(b"!#$%&*+/<=>@[]^_{|}~\\")] = True
_CAPITAL[ord("A") : ord("Z") + 1] = True
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_BAR = frozenset(b"|#*-=_~")


def measures(texts: pa.Array) -> np.ndarray:
    """For each text: share of words like the one before, distinct words over the expected, share of
    capitals among letters, of symbols among bytes, symbols per word, and bytes per word; and the number of words."""
    rows = []
    data = [t.as_py().encode() if t.is_valid else b"" for t in texts]
    for at, words in words_of(texts):
        for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:]), at):
            own, n, raw = words.hashes[a:b], b - a, np.frombuffer(data[i], np.uint8)
            symbols = int(_SYMBOL[raw].sum())
            letters = int(_LETTER[raw].sum())
            same = int((own[1:] == own[:-1]).sum()) / max(1, n - 1)
            rows.append((same, len(np.unique(own)) / max(1, n) ** 0.8, int(_CAPITAL[raw].sum()) / max(1, letters), symbols / max(1, len(raw)), symbols / max(1, n), len(raw) / max(1, n), n))
    return np.array(rows, float).reshape(-1, 7)


def votes(found: np.ndarray) -> np.ndarray:
    """The labellers' votes on texts with these measures; all are silent on a text without words."""
    same, distinct, capitals, symbols, per_word, length, n = found.T
    pick = lambda bad, good: np.where(bad, BAD, np.where(good, GOOD, NONE))
    out = np.stack([
        pick((same > 0.3) & (n > 4), same < 0.05), pick((distinct < 0.35) & (n > 20), distinct > 0.7), pick((capitals > 0.5) & (n > 2), capitals < 0.2),
        pick(symbols > 0.08, symbols < 0.02), pick(per_word > 0.4, per_word < 0.1), pick((length > 25) | (length < 2), (length > 3) & (length < 15)),
    ], axis=1)
    out[n == 0] = NONE
    return out


def estimate(patterns: np.ndarray, counts: np.ndarray, turns: int = 50) -> np.ndarray:
    """Probability that a text with each vote pattern is good, by expectation-maximisation.

    There is one kind of good text and, since texts are bad in ways that few labellers notice, a kind of bad text
    for each labeller.  It starts from texts that nobody calls bad, and from the first labeller that does.
    Shares of votes are smoothed by one text.
    """
    bad = patterns == BAD
    first = np.where(bad.any(axis=1), bad.argmax(axis=1) + 1, 0)
    kinds = 0.9 * np.eye(patterns.shape[1] + 1)[first] + 0.1 / (patterns.shape[1] + 1)
    for _ in range(turns):
        logs = []
        for weight in (counts[:, None] * kinds).T:
            shares = np.stack([(weight @ (patterns == v) + 1 / 3) / (weight.sum() + 1) for v in range(3)])
            logs.append(np.log(weight.sum() + 1e-3) + sum(np.log(shares[patterns[:, j], j]) for j in range(patterns.shape[1])))
        kinds = np.exp(np.array(logs) - np.max(logs, axis=0)).T
        kinds /= kinds.sum(axis=1, keepdims=True)
    return kinds[:, 0]


def _features(texts: pa.Array, found: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text its hashed trigrams, and its measures scaled to about 0 .. 1."""
    return zip(trigrams(texts, BITS), np.clip(found[:, :6] * [1, 1, 1, 5, 0.5, 0.04], 0, 2))


def score_quality(docs: DataFrame) -> DataFrame:
    """Score the quality of ``docs`` (doc_id, text) without labels.

    Returns doc_id, votes (one digit per labeller: 1 good, 0 bad, 2 silent), label (the posterior that the votes
    give), quality (the scorer's probability) and kept (quality of at least one half).  A null text or one without
    words has quality 0.  Repeated rows count each; other columns are not read.
    """
    ship_package(docs.sparkSession)
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = measures(batch["text"])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "votes": pa.array(["".join(map(str, v)) for v in votes(found)], pa.string()),
                "measures": pa.array(list(found), pa.list_(pa.float64())),
            })

    voted = materialize(spark, texts.mapInArrow(vote, "doc_id long, votes string, measures array<double>"), "quality_votes")
    counted = voted.groupBy("votes").count().collect()  # at most 3 ** 6 patterns
    patterns = np.array([[int(v) for v in r["votes"]] for r in counted], int).reshape(-1, len(LABELLERS))
    labels = dict(zip((r["votes"] for r in counted), estimate(patterns, np.array([r["count"] for r in counted], float)).tolist()))

    n_rows = sum(r["count"] for r in counted)
    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.lit(int(min(1.0, SAMPLE_ROWS / max(1, n_rows)) * (1 << 20)) + 1))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = measures(batch["text"])
            rows = [np.append(np.bincount(t, minlength=1 << BITS) * (SCALE / max(1, len(t))), m) for t, m in _features(batch["text"], found)]
            good = [labels["".join(map(str, v))] for v in votes(found)]
            yield pa.RecordBatch.from_pydict({"features": pa.array(rows, pa.list_(pa.float64())), "good": pa.array(good, pa.float64())})

    described = materialize(spark, sample.repartition(6).mapInArrow(describe, "features array<double>, good double"), "quality_sample")
    halves = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("good").alias("weight")), F.struct(F.lit(0.0).alias("label"), (1 - F.col("good")).alias("weight"))))
    examples = described.select(array_to_vector("features").alias("features"), halves.alias("half")).select("features", "half.*").where("weight > 0.001")
    if examples.select("label").distinct().count() < 2:
        weights, constant = np.zeros((1 << BITS) + 6), float(np.log((max(labels.values(), default=1.0) + 1e-3) / (1 - max(labels.values(), default=1.0) + 1e-3)))
    else:
        model = LogisticRegression(weightCol="weight", regParam=1e-5, maxIter=50, standardization=False).fit(examples)
        weights, constant = model.coefficients.toArray(), model.intercept
    table = weights[: 1 << BITS, None] * SCALE

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = measures(batch["text"])
            logit = np.array([summed(table, t)[0] / max(1, len(t)) + m @ weights[1 << BITS :] + constant for t, m in _features(batch["text"], found)])
            quality = np.where(found[:, 6] > 0, 1 / (1 + np.exp(-np.clip(logit, -50, 50))), 0.0)
            given = ["".join(map(str, v)) for v in votes(found)]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "votes": pa.array(given, pa.string()), "label": pa.array([labels[v] for v in given], pa.float64()), "quality": pa.array(quality, pa.float64())})

    return texts.mapInArrow(judge, "doc_id long, votes string, label double, quality double").withColumn("kept", F.col("quality") >= 0.5)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, and whether to keep it."""
    return score_quality(read_table(spark, data_dir, "documents"))
