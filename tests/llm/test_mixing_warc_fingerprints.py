import base64
import hashlib
import re

import numpy as np
import pytest

from cardwatch.llm import fingerprints, mixing, warc
from cardwatch.session import run_dir


def n_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def test_targets_stop_at_the_repeats_and_share_the_excess():
    assert mixing.targets({"a": 10, "b": 90, "c": 100}, {"a": 1, "b": 1, "c": 2}) == {"a": 30.0, "b": pytest.approx(170 / 3), "c": pytest.approx(340 / 3)}
    assert mixing.targets({"a": 0}, {"a": 1}) == {"a": 0.0}


@pytest.mark.parametrize("n", [1, 2, 3, 7, 64, 1000])
def test_permuted_is_a_permutation(n):
    assert sorted(mixing.permuted(np.arange(n), n, key=5)) == list(range(n))


def test_mix_comes_near_its_targets_and_repeats_exactly(docs):
    weights = mixing.cycled_weights(docs)
    assert weights == {"src0": 1, "src1": 2, "src2": 3, None: 1}
    documents, passages = mixing.mix(docs, weights, block_words=8)
    rows = {r["row"]: r for r in documents.collect()}
    assert sorted(r["size"] for r in rows.values()) == sorted(n_words(r["text"]) for r in docs.collect())
    taken, by_target = {}, {}
    for p in passages.collect():
        assert 0 <= p["first_word"] and p["first_word"] + p["n_words"] <= rows[p["row"]]["size"]
        taken[p["row"]] = taken.get(p["row"], 0) + p["n_words"]
        source = rows[p["row"]]["target"], rows[p["row"]]["source_size"]
        by_target[source] = by_target.get(source, 0) + p["n_words"]
    assert all(n <= 3 * rows[r]["size"] for r, n in taken.items())
    assert by_target == {s: pytest.approx(s[0], rel=0.03, abs=40) for s in by_target}
    again = {r["row"]: r["n"] for r in mixing.mix(docs, weights, block_words=8)[1].groupBy("row").agg({"n_words": "sum"}).withColumnRenamed("sum(n_words)", "n").collect()}
    assert again == taken


def test_slots_are_filled_by_many_tasks_and_never_broadcast(docs, monkeypatch):
    weights = mixing.cycled_weights(docs)
    monkeypatch.setattr(mixing, "TASK_SHARDS", 1)
    monkeypatch.setattr(mixing, "SHARD_SLOTS", 500)
    passages = mixing.mix(docs, weights, block_words=8)[1]
    plan = passages._jdf.queryExecution().toString()
    assert re.search(r"SortMergeJoin \[source_no#\d+L?, block#", plan) and not re.search(r"BroadcastHashJoin \[source_no#\d+L?, block#", plan)
    assert int(re.search(r"Exchange hashpartitioning\(shard#\d+L?, (\d+)\), REPARTITION_BY_NUM", plan)[1]) > 1
    assert passages.count() > 0


def test_mixed_documents_hold_parts_of_their_texts(docs):
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    mixed = mixing.mixed_documents(docs, mixing.cycled_weights(docs))
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    words = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t)
    assert rows and all(set(words(r["text"])) <= set(words(texts[r["doc_id"]])) for r in rows)
    assert any(r["text"] == texts[r["doc_id"]] for r in rows)


def test_mix_of_no_words(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "a", " ")], "doc_id long, source string, text string")
    documents, passages = mixing.mix(docs, {None: 1, "a": 2})
    assert documents.count() == 2 and passages.count() == 0
    assert mixing.mix(docs.limit(0), {})[1].count() == 0


def test_archives_return_every_page(spark):
    htmls = ["<p>a</p>", "<p>ü</p>", None, "", "<p>a</p>", "x" * 5000, "<p>a</p>", "", "line\r\n\r\nWARC/1.1\r\n"]
    rows = [(i * 7 % 50, f"http://example.com/{i} \n" if i % 2 else None, h, 1) for i, h in enumerate(htmls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, n int").repartition(3)
    manifest = warc.write_warc(pages, run_dir(spark, "test"), "2024-01-01T00:00:00Z", file_bytes=700)
    found = {r["page_id"]: tuple(r)[1:] for r in warc.read_warc(manifest).collect()}
    assert len(found) == len(rows)
    for page_id, _, html, _ in rows:
        largest = max(p for p, _, h, _ in rows if (h or "") == (html or ""))
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert found[page_id] == (len(data), digest, *(("response", None) if page_id == largest else ("revisit", largest)))
    assert warc.read_warc(warc.write_warc(pages.limit(0), run_dir(spark, "test"), "2024-01-01T00:00:00Z")).count() == 0


@pytest.mark.parametrize("n_parts", [1, 7])
def test_fingerprints_of_edited_texts(docs, n_parts):
    rows = sorted(((r["doc_id"], r["text"] or "") for r in docs.collect()), reverse=True)
    found = {r["doc_id"]: r for r in fingerprints.compare_with_edits(docs, n_parts).collect()}
    assert len(found) == len(rows)
    by_text = {}
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        row, third = found[doc_id], len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert by_text.setdefault(text, row["fingerprint"]) == row["fingerprint"]
        assert 0 <= row["near_next"] <= 1 and (row["near_edited"] == 1 or text != edited)
        if len(set(text)) > 5 and len(text) > 1000:
            assert row["near_edited"] > 0.45
    assert len(set(by_text.values())) == len(by_text)


def test_chunks_resist_a_shift(texts):
    text = max((t for t in texts if t and len(set(t)) > 5), key=len)
    assert b"".join(fingerprints.chunks(text.encode())) == text.encode()
    assert fingerprints.likeness(fingerprints.digests(text), fingerprints.digests("shift " + text)) > 0.9
