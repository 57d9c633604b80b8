"""Token files: a round trip against the tokenizers library, and questions to the compressed file."""

import numpy as np
import pyarrow as pa
import pytest

from riverbank.llm import tokenfiles
from riverbank.llm.wavelet import BLOCK, WaveletMatrix, pack
from riverbank.streaming.workdir import work_dir
from tests.llm.test_operators import ODD, frame, vocabulary


def matrix(values: np.ndarray) -> WaveletMatrix:
    data, ends, ones = pack(values)
    return WaveletMatrix(len(values), ends, ones, lambda length, offset: data[offset : offset + length])


@pytest.mark.parametrize("size,top", [(0, 1), (1, 1), (5, 3), (BLOCK, 70), (BLOCK * 2 + 17, 50_000)])
def test_planes_answer_like_the_plain_sequence(size, top):
    draw = np.random.default_rng(5)
    values = (draw.integers(0, top, size) ** 2 // top).astype(np.uint32)
    found = matrix(values)
    assert np.array_equal(found.values(), values)
    for place in draw.integers(0, size, 20) if size else []:
        value = int(values[place])
        places = np.flatnonzero(values == value)
        assert found[place] == value and found.count(value) == len(places)
        assert found.count(value, int(place)) == np.count_nonzero(values[:place] == value)
        nth = int(draw.integers(0, len(places)))
        assert found.place(value, nth) == places[nth]
    assert found.count(top + 1) == found.count(1 << 40) == 0
    with pytest.raises(IndexError):
        found.place(top + 1, 0)
    with pytest.raises(IndexError):
        found[size]


def test_files_hold_every_id_in_order_of_documents(spark, monkeypatch):
    from tokenizers import Tokenizer

    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = ODD + ["A<|endoftext|>b  Straße x", "e ́\né", "don't  'S 12", 'say "1"'] + [f"some words {n} " * n for n in range(40)]
    docs = frame(spark, texts).unionByName(frame(spark, ["no id"]).selectExpr("cast(null as long) doc_id", "text", "lang", "id", "n"))
    index = tokenfiles.write_token_files(spark, docs, path, work_dir(spark, "tokens")).cache()
    rows = sorted(tokenfiles.read_token_files(spark, index).collect(), key=lambda r: r.start)
    expected = [(None, "no id"), *enumerate(texts)]
    whole = []
    for row, (i, text) in zip(rows, expected, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.doc_id, row.start, row.n_tokens) == (i, len(whole), len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        whole += ids
    whole = np.array(whole)
    counts = {r.token: r.n for r in tokenfiles.count_tokens(spark, index, [1, 0, 49407, 60_000]).collect()}
    assert counts == {t: np.count_nonzero(whole == t) for t in (1, 0, 49407, 60_000)}
    places = sorted(r.place for r in tokenfiles.find_tokens(spark, index, [1]).collect())
    assert places == np.flatnonzero(whole == 1).tolist()


def test_no_documents_give_no_files(spark):
    index = tokenfiles.write_token_files(spark, frame(spark, ["a"]).limit(0), vocabulary("word_bpe_49k.json"), work_dir(spark, "tokens"))
    assert index.count() == 0 and tokenfiles.read_token_files(spark, index).count() == 0


def test_files_are_bounded_and_documents_whole(monkeypatch):
    monkeypatch.setattr(tokenfiles, "FILE_TOKENS", 10)
    sizes = [4, 4, 3, 25, 1, 9, 1]
    bounds = np.cumsum([0, *sizes])
    batch = pa.array(range(len(sizes))), np.arange(sum(sizes)), bounds
    files = [([i for d in documents for i in d["id"].to_pylist()], ids) for documents, ids in tokenfiles._files([batch, batch])]
    assert [names for names, _ in files] == [[0, 1], [2], [3], [4, 5], [6, 0, 1], [2], [3], [4, 5], [6]]
    assert np.array_equal(np.concatenate([ids for _, ids in files]), np.tile(np.arange(sum(sizes)), 2))


def test_chunks_encode_like_whole_texts(monkeypatch):
    import random

    from tokenizers import Tokenizer

    from riverbank.llm import chunks

    monkeypatch.setattr(chunks, "SLICE_BYTES", 500)
    monkeypatch.setattr(chunks, "REMEMBERED", 300)
    path, draw = vocabulary("word_bpe_49k.json"), random.Random(11)
    library, encoder = Tokenizer.from_file(path), tokenfiles.word_encoder(path)
    signs = ["It's", "don't,", "A.", "é", "é.", ").", "x!?", "İ", "ΣΑΣ", "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "1st", "12.5", "\t", " ", "漢字。", "s'", "'s.", "\r", "...", " "]
    texts = ODD + ["".join(draw.choice(signs) + draw.choice(["", " ", "\n", ". "]) for _ in range(draw.randrange(30))) for _ in range(400)]
    at = 0
    for part in chunks.text_slices(pa.array(texts)):
        ids, bounds = encoder.encode(part)
        for a, b in zip(bounds, bounds[1:]):
            assert ids[a:b].tolist() == library.encode(texts[at] or "", add_special_tokens=False).ids, texts[at]
            at += 1
    assert at == len(texts)
