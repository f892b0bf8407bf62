import os
import random

import numpy as np
import pytest

import corpus_pipeline
from cardwatch.llm import language, quality

#: Made-up languages: each has syllables of its own.
SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["schl", "ung", "eit", "er"], "cc": ["ção", "es", "lha", "ndo"]}


def invented(name: str, n: int, rng: random.Random) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[name], k=rng.randint(1, 3))) for _ in range(n))


def test_evidence_decides_the_language(spark):
    rng = random.Random(0)
    rows = []
    for i in range(300):
        name = rng.choice(list(SYLLABLES))
        declared = name if rng.random() < 0.9 else rng.choice([None, "aa"])
        html = f'<html lang="{declared}-XY"><p>{invented(name, 30, rng)}</p></html>' if declared else f"<p>{invented(name, 30, rng)}</p>"
        rows.append((i, f"https://www.{name}{i % 4}.example.{name}/x", html, name))
    # One word that all languages know: only declaration and address can tell.
    rows += [(1000, "https://www.bb1.example.bb/y", '<html lang="bb"><p>ok</p></html>', "bb"), (1001, None, None, None), (1002, "no address", "", None), (1003, None, "<p>漢字仮名交じり文の例文ですよね</p>", "und")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, truth string")
    found = {r["page_id"]: r for r in language.identify_pages(pages).collect()}
    assert len(found) == len(rows)
    assert np.mean([found[i]["language"] == truth for i, _, _, truth in rows if truth]) > 0.99
    assert found[1000]["language"] == "bb" and not found[1001]["kept"] and not found[1003]["kept"]
    assert language.identify_pages(pages.limit(0)).count() == 0


def test_documents_and_pages_get_a_language(spark, sf01):
    found = language.corpus_languages(spark, sf01).toPandas()
    pages = spark.read.parquet(os.path.join(sf01, "pages.parquet")).selectExpr("page_id", "regexp_extract(html, 'lang=\"([a-z]+)', 1) as declared").toPandas()
    documents = spark.read.parquet(os.path.join(sf01, "documents.parquet")).toPandas()
    assert sorted(found["doc_id"].dropna()) == sorted(documents["doc_id"])
    assert sorted(found["page_id"].dropna()) == sorted(pages["page_id"])
    both = pages[pages["declared"] != ""].merge(found, on="page_id")
    assert len(both) and (both["declared"] == both["language"]).mean() > 0.9


def test_rare_languages_are_known(spark, monkeypatch):
    """Many rows of one language don't hide another with a few, nor many rare ones."""
    monkeypatch.setattr(language, "SAMPLE_ROWS", 40)
    rng = random.Random(3)
    rows = [(i, invented("aa", 20, rng), "aa", "x") for i in range(3000)] + [(5000 + i, invented("bb", 40, rng), "bb", "x") for i in range(5)]
    for k in range(60):  # invented languages with letters of their own
        rows.append((6000 + k, " ".join("".join(rng.choices([chr(0x4E00 + 9 * k + j) for j in range(9)], k=4)) for _ in range(30)), f"q{k}", "x"))
    found = {r["doc_id"]: r for r in language.identify_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert [i for i, _, name, _ in rows if found[i]["language"] != name or not found[i]["kept"]] == []


def test_quality_agrees_with_held_out_labels(spark, sf01):
    """The labels in the table play no part in training."""
    found = quality.document_quality(spark, sf01).select("doc_id", "kept")
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet")).select("doc_id", "quality")
    rows = found.join(labels, "doc_id").collect()
    assert np.mean([r["kept"] == bool(r["quality"]) for r in rows]) > 0.97


def test_quality_of_odd_rows(spark, docs):
    found = {r["doc_id"]: r for r in quality.score_quality(docs).collect()}
    for row in docs.collect():
        assert found[row["doc_id"]]["kept"] or (row["text"] or "").split() == [] or len(row["text"].split()) < 15
        assert (row["text"] or "").split() or found[row["doc_id"]]["quality"] == 0
    assert quality.score_quality(docs.limit(0)).count() == 0


def test_near_copies_of_short_texts_go(spark):
    """Made-up texts of 6 to 15 words, each with a copy that has one word more."""
    rng = random.Random(8)
    texts = [[f"w{rng.randrange(10**9)}" for _ in range(6 + i % 10)] for i in range(1500)]
    rows = [(2 * i + k, " ".join([*words, *["more"] * k])) for i, words in enumerate(texts) for k in (0, 1)]
    left = {r["doc_id"] for r in corpus_pipeline.distinct_documents(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()}
    # n words have n - 4 shingles of five words, and the copy one more.
    assert left == {2 * i + k for i, words in enumerate(texts) for k in (0, 1) if k == 0 or (len(words) - 4) / (len(words) - 3) < 0.8}


@pytest.fixture(scope="module")
def corpus(spark):
    """Documents invented for the test: copies, near copies, a common passage, and an empty text."""
    rng = random.Random(5)
    passage = invented("aa", 60, rng)
    texts = [invented(rng.choice(list(SYLLABLES)), 200, rng) for _ in range(60)]
    texts += [texts[0], texts[1].rsplit(" ", 3)[0], f"{texts[2][:300]} {passage}", f"{passage} {invented('bb', 150, rng)}", None, ""]
    rows = [(i, t, "aa" if i % 7 else None, f"src{i % 4}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def test_stages(spark, corpus):
    docs, ids = corpus, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), corpus.schema)
        assert docs.columns == corpus.columns
        assert all(r["n_chars"] == len(r["text"]) for r in docs.collect())
        ids.append({r["doc_id"] for r in docs.collect()})
    assert ids[0] == set(range(64))
    assert ids[1] == set(range(64)) - {60, 61}
    assert ids[2] == ids[1]
    assert ids[3] <= ids[2]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r["doc_id"] for r in packed.collect()} == ids[3]
