"""Importance resampling towards a target corpus, by hashed n-grams.

Both corpora's n-grams are counted in a fixed number of buckets.  A document's weight is the mean log
ratio of its n-grams' shares in the target and in the whole; adding Gumbel noise and taking the highest
scores draws documents without replacement in proportion to the weights.  The noise comes from
the document's id, so every run draws the same ones.  Buckets are CRC-32 sums (:mod:`cardwatch.llm.crc`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.crc import crc32_spans
from cardwatch.session import materialize, ship_package
from cardwatch.sources.tables import read_table

#: Texts are hashed together up to so many bytes, or one at a time if longer.
STEP_BYTES = 2 << 20
#: Words are runs of ASCII letters and digits (A-Z as a-z) and of all bytes beyond ASCII; 0 stands for other bytes.
_WORD_BYTES = np.arange(256, dtype=np.uint8)
_WORD_BYTES[:128] = [ord(chr(b).lower()) if chr(b).isalnum() else 0 for b in range(128)]
_SPACE = 0x20


def ngram_buckets(texts: pa.Array, longest: int, n_buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For consecutive groups of texts: buckets of all n-grams, and each text's number of n-grams and of words.

    N-grams are runs of 1 to ``longest`` words joined by one space; a text's own ones follow each other.
    A null text has none.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data, at = np.frombuffer(data or b"", np.uint8), 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + STEP_BYTES, "right")) - 1)
        yield _hashed(data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at], longest, n_buckets)
        at = end


def _hashed(data: np.ndarray, offsets: np.ndarray, longest: int, n_buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    folded = _WORD_BYTES[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = folded > 0
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]  # a word never goes on in the next text
    starts[cuts] |= inside[1:-1][cuts]
    ends[cuts - 1] |= inside[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    first = np.searchsorted(starts, offsets)
    n_words = np.diff(first)
    if longest > 1:  # lay the words out with one space between them
        lengths = ends - starts
        after = np.cumsum(lengths + 1)
        joined = np.full(int(after[-1]) if len(after) else 0, _SPACE, np.uint8)
        place = np.arange(int(lengths.sum())) + np.repeat(np.arange(len(lengths)), lengths)
        joined[place] = folded[np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(int(lengths.sum()))]
        folded, starts, ends = joined, after - lengths - 1, after - 1
    text = np.repeat(np.arange(len(n_words)), n_words)
    found, owners = [], []
    for n in range(1, longest + 1):
        whole = np.flatnonzero(text[n - 1 :] == text[: len(text) - n + 1]) if len(text) >= n else np.empty(0, np.int64)
        found.append(crc32_spans(folded, starts[whole], ends[whole + n - 1]) % np.uint32(n_buckets))
        owners.append(text[whole])
    buckets, owners = np.concatenate(found), np.concatenate(owners)
    if longest > 1:
        buckets = buckets[np.argsort(owners, kind="stable")]
    return buckets.astype(np.int64), np.bincount(owners, minlength=len(n_words)), n_words


def bucket_counts(texts: DataFrame, longest: int, n_buckets: int) -> np.ndarray:
    """How many n-grams of the column ``text`` fall into each bucket.  Tasks count; the driver gets a row per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for buckets, _, _ in ngram_buckets(batch["text"], longest, n_buckets):
                total += np.bincount(buckets, minlength=n_buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    counted = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(n_buckets, np.int64)
    total[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    return total


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1,000 times the log ratio of each bucket's share in the target and in the corpus, floored; one is added to all counts."""
    own, target, n = own.astype(float), target.astype(float), len(own)
    ratio = (target + 1) * (own.sum() + n) / ((own + 1) * (target.sum() + n))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def resample(
    docs: DataFrame, target: DataFrame, percent: int, longest: int = 1, n_buckets: int = 10_000, least_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Draw ``percent`` % of the ``docs`` (doc_id, text) that have ``least_words`` or more, favouring those like ``target`` (text).

    Returns for every row doc_id, n_features (its n-grams), weight, score, and rank: 1, 2, 3, ... for
    those drawn, else null.  Null and empty texts have no n-grams and weight 0.  Equal scores go by the smaller id, a
    null id first; rows that repeat an id are rows of their own with equal noise.  With an empty target
    all weights reflect the corpus alone.  Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    gains = bucket_gains(bucket_counts(docs, longest, n_buckets), bucket_counts(target, longest, n_buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for buckets, n_features, n_words in ngram_buckets(batch["text"], longest, n_buckets):
                sums = np.diff(np.concatenate([[0], np.cumsum(gains[buckets])])[np.concatenate([[0], np.cumsum(n_features)])])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(at, len(n_words)), "n_features": n_features, "n_words": n_words,
                    "weight": sums // np.maximum(n_features, 1),
                })
                at += len(n_words)

    weighed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(weigh, "doc_id long, n_features long, n_words long, weight long")
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / float(1 << 32))))
    scored = materialize(spark, weighed.withColumn("score", F.col("weight") + noise), "resampling_scores")

    long_enough = F.col("n_words") >= least_words
    # Scores are whole numbers within the range of the gains and the noise, so there are few different ones.
    scores = scored.where(long_enough).groupBy("score").count()
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    placed = scores.select(
        F.col("score").alias("reached"), F.coalesce(F.sum("count").over(higher), F.lit(0)).alias("before"),
        F.floor(F.sum("count").over(Window.partitionBy()) * percent / 100).alias("wanted"),
    ).where("before < wanted")
    joined = scored.join(placed, long_enough & (F.col("score") == F.col("reached")), "left")
    among = Window.partitionBy("score", F.col("before").isNull()).orderBy("doc_id", "weight", "n_features")
    drawn = joined.where("before is not null").withColumn("rank", F.col("before") + F.row_number().over(among))
    drawn = drawn.withColumn("rank", F.when(F.col("rank") <= F.col("wanted"), F.col("rank")))
    rest = joined.where("before is null").withColumn("rank", F.lit(None).cast("long"))
    return drawn.unionByName(rest).select("doc_id", "n_features", "weight", "score", "rank")


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn towards the benchmark texts."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), percent=10)
