"""Alignment of two tokenizers' tokens over the same texts.

Tokens of both tokenizers lie on one axis of bytes.  Each token points to the overlapping token that ends
farthest right; following the pointers in doubled steps leads every token to the last one of its group,
the smallest stretch at whose end tokens of both end.  Every overlapping pair is a link, and links are
judged by how often the corpus links the same two ids.

Both tokenizers start a new token at a single space between visible characters.  Texts are cut there,
and workers remember the alignment of the pieces, most of which repeat.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.tokens import byte_of_char, default_tokenizer
from cardwatch.session import materialize, ship_package
from cardwatch.sources.tables import read_table

PIECE_MODEL_FILE = "piece_bpe_32k.model"
#: Links of the text pieces whose alignment a worker remembers (about 80 bytes each), and pieces that it aligns at once.
REMEMBERED_LINKS, STEP_PIECES = 2_000_000, 50_000
#: Bytes of the documents whose links are counted together, or one document if it is longer.
BLOCK_BYTES = 4_000_000
_CUT = re.compile(r"(?<=[^ ]) (?=\S)")

MEASURED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "block long, links binary, pairs array<struct<pair: long, n: long>>"
)
RESULT = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def _piece_bytes(piece: str) -> bytes:
    if re.fullmatch(r"<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


def terminals(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For tokens that cover the same bytes and end at the given offsets: the last a-token of each a-token's group."""
    n = len(ends_a)
    over_a, over_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    after = np.concatenate([np.where(ends_b[over_a] > ends_a, over_a + n, np.arange(n)), over_b])
    while True:
        farther = after[after]
        if (farther == after).all():
            return after[:n]
        after = farther


class Aligner:
    """Aligned tokens of text pieces, by number.  A piece whose tokens don't spell it out has none."""

    def __init__(self, byte_level: str, pieces: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces)
        self.a.encode_special_tokens = True
        chars, size = byte_of_char(), self.a.get_vocab_size()
        vocabulary = [self.a.id_to_token(i) for i in range(size)]
        self.bytes_a = [bytes(chars[c] for c in t) if t and all(c in chars for c in t) else b"" for t in vocabulary]
        self.bytes_b = [_piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.length_a, self.length_b = (np.array([len(t) for t in found]) for found in (self.bytes_a, self.bytes_b))
        self.marked = [f"{i}{mark}" for i in range(max(len(self.bytes_a), len(self.bytes_b))) for mark in ",|;"]
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str] = []
        self.shapes = np.empty((0, 4), np.int64)  # a-tokens, b-tokens, groups and links of each piece
        self.links = np.empty(0, np.int64)  # those of all pieces, one after the other

    def spelled(self, pieces: list[str], ids_a: list[list[int]], ids_b: list[list[int]]) -> list[bool]:
        """Whether both tokenizers' tokens spell out each piece."""
        wanted = [b" " + p.encode() for p in pieces]
        joined = lambda ids, known: b"".join([known[i] for i in ids])
        if b"".join(wanted) == joined(chain.from_iterable(ids_a), self.bytes_a) == joined(chain.from_iterable(ids_b), self.bytes_b):
            return [True] * len(pieces)
        return [joined(a, self.bytes_a) == w == joined(b, self.bytes_b) for w, a, b in zip(wanted, ids_a, ids_b)]

    def learn(self, pieces: list[str]) -> None:
        """Align new pieces, each of which stands after a space, all at once."""
        ids_a = [e.ids for e in self.a.encode_batch_fast([" " + p for p in pieces], add_special_tokens=False)]
        ids_b = self.b.encode(pieces, num_threads=1)
        sound = self.spelled(pieces, ids_a, ids_b)
        ids_a, ids_b = ([ids if ok else [] for ids, ok in zip(found, sound)] for found in (ids_a, ids_b))
        n_a, n_b = (np.fromiter(map(len, found), np.int64, len(found)) for found in (ids_a, ids_b))
        a, b = (np.fromiter(chain.from_iterable(found), np.int64) for found in (ids_a, ids_b))
        ends_a, ends_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])

        last = terminals(ends_a, ends_b)
        last_a = np.flatnonzero(last == np.arange(len(a)))
        group_a, group_b = np.searchsorted(last_a, last), np.searchsorted(ends_a[last_a], ends_b)
        n_groups = np.diff(np.searchsorted(last_a, _offsets(n_a)))

        first_b = np.searchsorted(ends_b, ends_a - self.length_a[a], "right")
        n_over = np.searchsorted(ends_b, ends_a) - first_b + 1
        over = np.repeat(first_b - _offsets(n_over)[:-1], n_over) + np.arange(int(n_over.sum()))
        n_links = np.diff(_offsets(n_over)[_offsets(n_a)])

        # All groups as one text: a group's a-ids, then its b-ids, each id with the mark that follows it.
        side = np.concatenate([2 * group_a, 2 * group_b + 1])
        order = np.argsort(side, kind="stable")
        ids, side = np.concatenate([a, b])[order], side[order]
        marks = np.where(np.append(side[1:], -1) == side, 0, 1 + side % 2)
        text = "".join([self.marked[i] for i in (3 * ids + marks).tolist()])
        written = _offsets(np.searchsorted(10 ** np.arange(1, 10), ids, "right") + 2)[_offsets(n_a + n_b)].tolist()

        self.number.update(zip(pieces, range(len(self.number), len(self.number) + len(pieces))))
        self.groups += [text[start : end - 1] for start, end in zip(written, written[1:])]
        self.shapes = np.concatenate([self.shapes, np.stack([n_a, n_b, n_groups, n_links], axis=1)])
        self.links = np.concatenate([self.links, np.repeat(a, n_over) << 32 | b[over]])

    def numbers(self, pieces: list[str]) -> np.ndarray:
        """The pieces' numbers, which hold until the next call."""
        if len(self.links) > REMEMBERED_LINKS:
            self.forget()
        new = list(set(pieces).difference(self.number))
        for at in range(0, len(new), STEP_PIECES):
            self.learn(new[at : at + STEP_PIECES])
        return np.fromiter(map(self.number.__getitem__, pieces), np.int64, len(pieces))


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: str) -> Aligner:
    """The worker's aligner; it stays for later tasks."""
    return Aligner(byte_level, pieces)


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _aligned_block(doc_ids: pa.Array, texts: list[str | None], known: Aligner, block: int) -> pa.RecordBatch:
    """Counts and links of some documents; a link is the place of its id pair in ``pairs``, which the first row holds."""
    pieces = [_CUT.split(text) if text else [] for text in texts]
    numbers = known.numbers([p for own in pieces for p in own])
    first = _offsets(np.array([len(own) for own in pieces]))
    differing = np.diff(_offsets(known.shapes[numbers, 0] == 0)[first]) > 0
    numbers = numbers[np.repeat(~differing, np.diff(first))]
    first = _offsets(np.where(differing, 0, np.diff(first)))
    totals = [np.diff(_offsets(column[numbers])[first]) for column in known.shapes.T]

    starts, lengths = _offsets(known.shapes[:, 3])[numbers], known.shapes[numbers, 3]
    links = known.links[np.repeat(starts - _offsets(lengths)[:-1], lengths) + np.arange(int(lengths.sum()))]
    pairs, links = np.unique(links, return_inverse=True)
    links = links.astype("<u4")
    ends = _offsets(totals[3])
    digests = []
    for a, b in zip(first[:-1], first[1:]):
        groups = ";".join([known.groups[i] for i in numbers[a:b]])
        digests.append(hashlib.sha256(groups.encode()).hexdigest() if groups else "")
    counted = [{"pair": p, "n": n} for p, n in zip(pairs.tolist(), np.bincount(links, minlength=len(pairs)).tolist())]
    return pa.RecordBatch.from_arrays(
        [
            doc_ids, *map(pa.array, totals), pa.array(digests), pa.array([block] * len(texts), pa.int64()),
            pa.array([links[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
            pa.array([counted] + [None] * (len(texts) - 1), pa.list_(pa.struct({"pair": pa.int64(), "n": pa.int64()}))),
        ],
        ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "block", "links", "pairs"],
    )


def align(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Align the tokens of a byte-level tokenizer (a) and a sentence-piece model (b) over each text of ``docs`` (doc_id, text).

    Returns per row doc_id, n_a, n_b (tokens), n_groups, n_links (overlapping a-b pairs), n_best (links that no other
    a-id has more often with the same b-id), count_sum (how often the corpus has each link's pair, summed up) and groups_sha256,
    the digest of the groups' ids as ``a1,a2|b1;a3|b2,b3``.  Texts are read after a space.  Null and empty texts, and those that a tokenizer doesn't
    spell out byte by byte, have zeros and no digest.  Rows that repeat an id are rows of their own; other columns are not read.

    Documents are counted in blocks: a block sends each different pair once, and gets its count back.
    """
    ship_package(docs.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, block = aligner(byte_level, pieces), TaskContext.get().partitionId() << 32
        for batch in batches:
            before = _offsets(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy())
            at = 0
            while at < batch.num_rows:
                end = max(at + 1, int(np.searchsorted(before, before[at] + BLOCK_BYTES, "right")) - 1)
                yield _aligned_block(batch["doc_id"][at:end], batch["text"][at:end].to_pylist(), known, block)
                at, block = end, block + 1

    stored = materialize(docs.sparkSession, docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, MEASURED), "aligned_tokens")
    uses = stored.where("pairs is not null").select("block", F.posexplode("pairs").alias("place", "use")).select("block", "place", "use.*")
    totals = uses.groupBy("pair").agg(F.sum("n").alias("count"))
    of_b = Window.partitionBy(F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)))
    totals = totals.withColumn("best", F.col("count") == F.max("count").over(of_b))
    judged = uses.join(totals, "pair").select(F.col("block").alias("of_block"), "place", "count", "best")

    def sum_up(own: pa.Table, judged: pa.Table) -> pa.Table:
        places = judged["place"].to_numpy()
        counts, best = np.zeros(len(places), np.int64), np.zeros(len(places), np.int64)
        counts[places], best[places] = judged["count"].to_numpy(), judged["best"].to_numpy()
        links = np.frombuffer(b"".join(own["links"].to_pylist()), "<u4")
        ends = _offsets(own["n_links"].to_numpy())
        for name, values in (("n_best", best), ("count_sum", counts)):
            own = own.append_column(name, pa.array(np.diff(_offsets(values[links])[ends])))
        return own.select(RESULT)

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return stored.drop("pairs").groupBy("block").cogroup(judged.groupBy("of_block")).applyInArrow(sum_up, schema)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of the two default tokenizers, aligned over all documents."""
    byte_level = default_tokenizer()
    return align(read_table(spark, data_dir, "documents"), byte_level, os.path.join(os.path.dirname(byte_level), PIECE_MODEL_FILE))
