import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cardwatch.llm import alignment
from cardwatch.llm.tokens import byte_of_char, default_tokenizer

PIECES = os.path.join(os.path.dirname(default_tokenizer()), alignment.PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def tokens():
    """Ids and bytes of both tokenizers' tokens of a whole text, read after a space."""
    a, b = Tokenizer.from_file(default_tokenizer()), SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    chars = byte_of_char()

    def of(text):
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        piece = lambda p: bytes([int(p[3:5], 16)]) if p.startswith("<0x") and len(p) == 6 else p.replace("▁", " ").encode()
        return [(i, bytes(chars[c] for c in a.id_to_token(i))) for i in ids_a], [(i, piece(b.id_to_piece(i))) for i in ids_b]

    return of


def spans(tokens):
    at = 0
    for i, spelled in tokens:
        yield i, at, at + len(spelled)
        at += len(spelled)


def plainly(rows, tokens):
    """Groups by common ends, and links by comparing every a-token with every b-token."""
    found, counts = [], Counter()
    for doc_id, text in rows:
        a, b = tokens(text) if text else ([], [])
        if not text or b"".join(t for _, t in a) != (" " + text).encode() or b"".join(t for _, t in b) != (" " + text).encode():
            found.append((doc_id, [], [], [], []))
            continue
        a, b = list(spans(a)), list(spans(b))
        links = [(i, j) for i, s, e in a for j, t, f in b if max(s, t) < min(e, f)]
        groups, start = [], 0
        for end in sorted({e for *_, e in a} & {f for *_, f in b}):
            groups.append("|".join(",".join(str(i) for i, _, e in own if start < e <= end) for own in (a, b)))
            start = end
        counts.update(links)
        found.append((doc_id, a, b, groups, links))
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return sorted(
        (
            doc_id, len(a), len(b), len(groups), len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
        for doc_id, a, b, groups, links in found
    )


def odd_texts():
    """Made-up mixtures of white space, special-token strings and other scripts."""
    rng = random.Random(3)
    parts = ["a", "b's", " ", "  ", "\n", "\t", "\r", "　", "\x1c", "é", "漢字", "🙂", "12", ".,!", "<0x0A>", "<|endoftext|>", "<s>", "\0", "Worte", "▁"]
    return ["".join(rng.choices(parts[:-1] if i % 9 else parts, k=rng.randint(1, 14))) for i in range(600)]


@pytest.mark.parametrize("block_bytes", [4_000_000, 500])
def test_alignment_equals_comparing_all_tokens(spark, docs, tokens, block_bytes, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block_bytes)
    short = docs.where("text is null or length(text) < 1500 or text like 'x%'")
    rows = [(r["doc_id"], r["text"]) for r in short.collect()] + [(2000 + i, t) for i, t in enumerate(odd_texts())]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, block int, pair int").repartition(4)
    found = alignment.align(table, default_tokenizer(), PIECES)
    assert sorted(map(tuple, found.collect())) == plainly(rows, tokens)


def test_pointers_lead_to_the_last_token_of_a_long_group():
    ends_a, ends_b = np.array([3, 5, 7, 9, 11, 20, 21]), np.array([2, 4, 6, 8, 10, 12, 20, 21])
    assert alignment.terminals(ends_a, ends_b).tolist() == [5] * 6 + [6]


def test_aligning_repeated_and_null_ids_and_an_empty_table(spark):
    schema = "doc_id long, text string"
    rows = [(1, "ab"), (1, "ab"), (None, "ab")]
    found = alignment.align(spark.createDataFrame(rows, schema), default_tokenizer(), PIECES).collect()
    assert [r["doc_id"] for r in found].count(1) == 2
    assert all(r["count_sum"] == 3 * r["n_links"] > 0 for r in found)
    assert alignment.align(spark.createDataFrame([], schema), default_tokenizer(), PIECES).count() == 0
