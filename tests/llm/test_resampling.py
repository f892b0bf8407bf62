import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from cardwatch.llm import resampling
from cardwatch.llm.crc import crc32_spans

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ngrams(text, longest):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plainly(rows, target, percent, longest, n_buckets, least_words, seed=2024):
    """The same draw by counters and loops."""
    hashed = lambda text: [zlib.crc32(g.encode()) % n_buckets for g in ngrams(text, longest)[1]]
    own, aim = Counter(b for _, t in rows for b in hashed(t)), Counter(b for t in target for b in hashed(t))
    n_own, n_aim = sum(own.values()) + n_buckets, sum(aim.values()) + n_buckets
    gain = lambda b: math.floor(1000 * math.log((aim[b] + 1) * n_own / ((own[b] + 1) * n_aim)))
    found = []
    for doc_id, text in rows:
        buckets = hashed(text)
        weight = sum(map(gain, buckets)) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        found.append([doc_id, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    long_enough = [f for f, (_, t) in zip(found, rows) if len(ngrams(t, 1)[0]) >= least_words]
    for rank, f in enumerate(sorted(long_enough, key=lambda f: (-f[3], f[0]))[: percent * len(long_enough) // 100], 1):
        f[4] = rank
    return sorted(map(tuple, found))


def test_sums_of_spans_equal_those_of_zlib():
    rng = np.random.default_rng(0)
    data = rng.integers(0, 256, 70_000).astype(np.uint8)
    starts = np.append(rng.integers(0, 60_000, 500), [0, 5])
    ends = np.append(starts[:-2] + rng.choice([1, 3, 63, 64, 65, 128, 129, 5000], 500), [70_000, 6])
    assert crc32_spans(data, starts, ends).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]
    assert len(crc32_spans(data, starts[:0], ends[:0])) == 0


@pytest.mark.parametrize("longest, percent, step", [(1, 10, 2 << 20), (3, 55, 100)])
def test_draw_equals_plain_counting(spark, docs, longest, percent, step, monkeypatch):
    monkeypatch.setattr(resampling, "STEP_BYTES", step)
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    aim = [rows[20][1], None, "", "one ONE-two"]
    target = spark.createDataFrame([(t, 1) for t in aim], "text string, score int")
    found = resampling.resample(docs, target, percent, longest, n_buckets=300, least_words=5)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == plainly(rows, aim, percent, longest, 300, 5)


def test_repeated_and_null_ids_and_empty_tables(spark):
    schema = "doc_id long, text string"
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c d"), (None, None)], schema)
    target = spark.createDataFrame([], "text string")
    found = resampling.resample(rows, target, percent=100, least_words=1).collect()
    assert sorted(r["rank"] or 0 for r in found) == [0, 1, 2, 3]
    assert [r["n_features"] for r in found if r["rank"] is None] == [0]
    assert resampling.resample(spark.createDataFrame([], schema), target, percent=100).count() == 0
