import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cardwatch.llm import packing, token_files
from cardwatch.llm.tokens import default_tokenizer, encoder
from cardwatch.session import run_dir


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_pieces_give_the_ids_of_the_whole_text(texts, plain):
    odd = ["a  b", "a \n b", "\n\n", " lead", "trail ", "it's we'll 12 345", "a\0b c", "tab\there", "x  y", "a\r\nb"]
    for text in [*texts, *odd]:
        assert np.frombuffer(encoder(default_tokenizer())(text), "<u4").tolist() == plain(text)


def test_token_files_hold_every_document_in_order(spark, docs, plain):
    manifest = token_files.write_token_files(docs, run_dir(spark, "test"), default_tokenizer(), end_id=0)
    found = [tuple(r) for r in token_files.read_token_files(manifest).orderBy("doc_id").collect()]
    start, expected = 0, []
    for row in docs.orderBy("doc_id").collect():
        ids = plain(row["text"]) + [0]
        expected.append((row["doc_id"], start, len(ids), crc(ids)))
        start += len(ids)
    assert found == expected


def test_token_files_of_an_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string"
    write = lambda rows: token_files.read_token_files(
        token_files.write_token_files(spark.createDataFrame(rows, schema), run_dir(spark, "test"), default_tokenizer(), 0)
    )
    assert write([]).count() == 0
    assert [r["doc_id"] for r in write([(3, "a"), (None, "b"), (3, "a")]).orderBy("start").collect()] == [None, 3, 3]


def test_each_id_is_packed_once_with_little_padding(docs, plain):
    pieces = packing.pack(docs, default_tokenizer(), end_id=1).toPandas()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(pieces["doc_id"]) == set(texts)
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = plain(texts[doc_id]) + [1]
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == ids
        assert own["start"].tolist() == np.cumsum([0, *own["length"]])[:-1].tolist()
        assert set(own["doc_tokens"]) == {len(ids)}
        assert own["ids_crc32"].tolist() == [crc(ids[s : s + n]) for s, n in zip(own["start"], own["length"])]
    for _, inside in pieces.sort_values("offset").groupby("sequence_id"):
        assert inside["offset"].tolist() == np.cumsum([0, *inside["length"]])[:-1].tolist()
        assert inside["length"].sum() <= 2048
    assert pieces["sequence_id"].nunique() * 2048 <= pieces["length"].sum() * 1.04 + 2048


def test_packing_an_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), default_tokenizer(), 1).count() == 0


@pytest.mark.parametrize("n_tokens", [1, 2, 67, 700, 1030, 1500, 2047, 2048, 2049, 100_000])
def test_cut_pieces_nearly_fill_a_part_of_a_sequence(n_tokens):
    lengths = packing.cut_lengths(n_tokens, 2048)
    assert sum(lengths) == n_tokens
    assert all(2048 // n * n >= 2048 * (1 - packing.MOST_PADDING) for n in lengths)
