import hashlib
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cardwatch.llm import components, repeats, shingle_sets, vectors
from cardwatch.llm.tokens import default_tokenizer, encoder


def reached(nodes, links):
    """Brute force: the smallest node that each one reaches."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= (root[a], root[b]) != (low, low)
            root[a] = root[b] = low
    return root


def invented_families(n_families: int, seed: int) -> list[str]:
    """Made-up texts, each with copies that differ in a few words, and common passages in between."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 5)))
    passages = [" ".join(word() for _ in range(30)) for _ in range(3)]
    texts = []
    for _ in range(n_families):
        base = [word() for _ in range(rng.choice([2, 4, 12, 30, 80, 300, 800]))]
        for _ in range(rng.choice([1, 1, 2, 5])):
            copy = list(base)
            for _ in range(int(len(copy) * rng.choice([0, 0, 0.01, 0.02, 0.05]))):
                copy[rng.randrange(len(copy))] = word()
            texts.append(rng.choice([" ", "\n"]).join(copy).title() + (" " + rng.choice(passages) if rng.random() < 0.3 else ""))
    return texts


@pytest.mark.parametrize("part_links", [60, 1_000_000])
def test_components(spark, monkeypatch, part_links):
    monkeypatch.setattr(components, "PART_LINKS", part_links)
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(60)] + [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(150)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert found == reached(nodes, [x for x in links if x[0] != x[1]])
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize(("n", "similarity", "block"), [(3, 0.9, 4000), (3, 0.9, 3), (5, 0.8, 4000)])
def test_near_groups_match_brute_force(spark, texts, monkeypatch, n, similarity, block):
    monkeypatch.setattr(shingle_sets, "BLOCK", block)
    rows = [(i * 17 % 1009, t) for i, t in enumerate([*texts, *invented_families(60, 2)])]
    sets = {}
    for doc_id, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        words = ["".join(c.lower() if c.isascii() else c for c in w) for w in words]
        sets[doc_id] = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]) - 1e-9]
    found = shingle_sets.near_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), n, similarity)
    expected = reached(sets, links)
    assert {tuple(r) for r in found.collect()} == {(i, len(s), expected[i]) for i, s in sets.items()}


def test_near_groups_of_no_rows(spark):
    assert shingle_sets.near_groups(spark.createDataFrame([], "doc_id long, text string"), 3, 0.9).count() == 0


@pytest.mark.parametrize("block_bytes", [3_000, 1 << 24])
def test_repeats_match_brute_force(spark, texts, monkeypatch, block_bytes):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(repeats, "SLICE_BYTES", 20_000)
    rows = [(i * 17 % 1009, t, "x", 1) for i, t in enumerate([*texts, *invented_families(40, 3)])]
    words = {i: (t or "").encode().split() for i, t, *_ in rows}
    first = {}
    for i in sorted(words):
        for p in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][p : p + 13]), i)
    found = {r["doc_id"]: r for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, kept string, other int").repartition(3), 13).collect()}
    assert len(found) == len(rows)
    for i, own in words.items():
        cut = {q for p in range(len(own) - 12) if first[tuple(own[p : p + 13])] < i for q in range(p, p + 13)}
        kept = b" ".join(w for q, w in enumerate(own) if q not in cut).decode()
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(own), len(cut))
        assert hashlib.sha256(found[i]["kept"].encode()).digest() == hashlib.sha256(kept.encode()).digest()
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string"), 13).count() == 0


def test_text_steps_free_the_memory_of_token_ids(tmp_path):
    path = str(tmp_path / "block.parquet")
    pq.write_table(pa.table({"doc_id": [1], "text": ["a b c d e f g"]}), path)
    for step in (lambda: list(shingle_sets.shingle_sets(pa.array(["a b c"]), 2)), lambda: repeats._Block(path, 6)):
        encoder(default_tokenizer())("some words")
        step()
        assert encoder.cache_info().currsize == 0


def test_near_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 20)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 16))
    made = [c + rng.normal(size=16) * 0.12 for c in centres for _ in range(5)] + [centres[0]] * 30 + [centres[0] * 3]
    data = np.array(made, np.float32).astype(float)
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    ids = [int(i) * 3 + 1 for i in rng.permutation(len(data) + len(odd))]
    rows = [(i, v) for i, v in zip(ids, [*data.tolist(), *odd])]
    found = {r["vec_id"]: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 0.9).collect()}
    unit = data / np.linalg.norm(data, axis=1)[:, None]
    pairs = [(ids[a], ids[b]) for a, b in zip(*np.nonzero(np.triu(unit @ unit.T >= 0.9, 1)))]
    counts = dict.fromkeys(ids, 0)
    for a, b in pairs:
        counts[a] += 1
        counts[b] += 1
    assert all(found[i]["n_links"] <= counts[i] for i in ids)
    assert sum(r["n_links"] for r in found.values()) >= 0.9 * sum(counts.values())
    expected = reached(ids, pairs)
    assert np.mean([found[i]["component_id"] == expected[i] for i in ids]) > 0.95
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found.values())
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), 0.9).count() == 0


def pairs_at(cosine: float, n: int, size: int, seed: int) -> np.ndarray:
    """Made-up vectors two by two, with the given cosine between them."""
    rng = np.random.default_rng(seed)
    a, b = (x / np.linalg.norm(x, axis=1)[:, None] for x in rng.normal(size=(2, n, size)))
    b -= (a * b).sum(axis=1)[:, None] * a
    b = cosine * a + (1 - cosine**2) ** 0.5 * b / np.linalg.norm(b, axis=1)[:, None]
    return np.stack([a, b], axis=1).reshape(-1, size)


def test_vectors_right_at_the_threshold_are_found(spark):
    data = pairs_at(0.901, 2000, 64, seed=6)
    found = vectors.near_vectors(spark.createDataFrame(list(enumerate(data.tolist())), "vec_id long, embedding array<double>"), 0.9)
    assert found.where("component_id = vec_id - vec_id % 2").where("n_links = 1").count() >= 0.93 * len(data)


def test_vectors_of_every_length_are_compared_and_ids_may_repeat(spark):
    rows = [(i, [1.0, 2.0, 3.0]) for i in (1, 2, 3)] + [(i, [1.0, 2.0]) for i in (4, 5, 5)] + [(6, [5.0]), (7, [2.0]), (None, [-1.0]), (8, [1.0, 2.01])]
    made = pairs_at(0.97, 40, 5, seed=7).tolist()
    table = spark.createDataFrame([(*r, 1, 2.0) for r in rows + list(enumerate(made, 100))], "vec_id long, embedding array<double>, node int, v double")
    found = sorted((r["vec_id"] or 0, r["n_links"], r["component_id"]) for r in vectors.near_vectors(table, 0.95).collect())
    assert found[:11] == [(0, 0, None), (1, 2, 1), (2, 2, 1), (3, 2, 1), (4, 3, 4), (5, 3, 4), (5, 3, 4), (6, 1, 6), (7, 1, 6), (8, 3, 4), (100, *found[10][1:])]
    assert sum(component == i - i % 2 or n > 1 for i, n, component in found[10:]) >= 76


def test_short_sets_at_the_threshold_share_a_part():
    """Where few elements fall into each part, several ways to cut make up for parts that are too small."""
    numbers = np.random.default_rng(5)
    for common, apart in ((16, 2), (32, 4)):
        for _ in range(300):
            x = numbers.integers(0, 1 << 64, common + 2 * apart, dtype=np.uint64)
            a, b = np.sort(x[: common + apart]), np.sort(np.concatenate([x[:common], x[common + apart :]]))
            assert np.intersect1d(*(shingle_sets.part_keys(s, 0.8, 3) for s in (a, b))).size
