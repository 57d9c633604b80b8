"""The corpus operators on small tables, against plain versions or exact round trips. All texts are made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riverbank.llm import bpe, langid, licences, packing, pii, quality, search, toxicity, warc

ODD = [None, "", " \t\n", "é", "a b c a b c a b c", "x " * 5000, "one\none\n\none two", "\x01#a@b.co\x01"]


def frame(spark, texts):
    """Texts with ids and columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", i, "x") for i, t in enumerate(texts)], "doc_id long, text string, lang string, id long, n string")


def test_quality_counts_equal_a_plain_count(spark):
    texts = ODD + ["the cat saw the dog and the cat saw the bird " * 9]
    for r in quality.quality_verdicts(spark, frame(spark, texts)).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        twice = {i + k for i, w in enumerate(windows) if Counter(windows)[w] > 1 for k in range(3)} if len(words) < 200 else set(range(len(words)))
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(twice))
        assert r.kept is False or not r.base_failed
    assert quality.quality_verdicts(spark, frame(spark, ["a"]).limit(0)).count() == 0


def test_languages_of_held_out_texts(spark):
    draw = random.Random(4)
    words = {"aa": ["the", "with", "ing", "that"], "bb": ["der", "und", "sch", "ich"]}
    rows = [(i, " ".join(draw.choices(words[k], k=draw.randrange(3, 90))), k) for i in range(240) for k in [draw.choice(["aa", "bb"])]]
    rows += [(1000, None, "aa"), (1001, "12 34", None), (1002, "", "bb")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in langid.identify_languages(spark, docs, docs.where("doc_id % 2 = 0")).collect()}
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (1000, 1001, 1002))
    held = [r for r in rows if r[0] < 1000 and r[0] % 2]
    assert np.mean([found[i].lang_pred == k for i, _, k in held]) > 0.95
    assert {r.lang_pred for r in langid.identify_languages(spark, docs, docs.limit(0)).collect()} == {"und"}


def test_top_products_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    rows = [(int(i), [float(x) for x in draw.integers(-3, 4, 5) / 8]) for i in range(300)] + [(900, None), (901, [None, 1.0]), (902, [float("nan")]), (903, [])]
    found = search.top_inner_products(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 7).collect()
    sound = {i: [int(np.floor(64 * x)) for x in v] for i, v in rows if i < 300 or i == 903}
    for q in (i for i in sound if i % 20 == 0):
        best = sorted((-sum(a * b for a, b in zip(sound[q], v)), i) for i, v in sound.items() if i != q)[:7]
        assert [(-r.score, r.vec_id) for r in sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)] == best


def test_rows_that_repeat_an_id_take_one_rank(spark):
    rows = [(0, [1.0]), (0, [1.0]), (0, [0.5]), (1, [2.0]), (1, [3.0]), (1, None), (2, [1.0])]
    found = search.top_inner_products(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, 5).collect()
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in found) == [(0, 1, 1, 64 * 192), (0, 2, 2, 64 * 64)]


def test_licence_phrases_and_notices(spark):
    texts = ODD + ["x. CC-BY cc by!", "Licensed under the Apache License, Version 2.0.", "apache was here; license no version", "All rights reserved"]
    found = {r.doc_id: r for r in licences.licence_labels(spark, frame(spark, texts)).collect()}
    assert len(found) == len(texts)
    n = len(ODD)
    assert (found[n].n_base, found[n].first_word, found[n].last_word, found[n].base_labels) == (2, 1, 3, "cc-by")
    assert (found[n + 1].base_labels, found[n + 1].labels) == ("", "apache-2.0")
    assert found[n + 2].labels == "" and found[n + 2].first_word is None
    assert found[n + 3].labels == "reserved" and found[0].n_words == 0


def test_personal_spans_and_redaction(spark):
    texts = ODD + ["é mail me.x@ab.org now", "ip 1.2.3.4.5.6.7.8 or 999.1.1.1", "card 4111 1111 1111 1111, 4111 1111 1111 1112", "call +44 (20) 7946-0000.", "1 " * 9000]
    docs = frame(spark, texts)
    found = {r.doc_id: r for r in pii.personal_spans(spark, docs).collect()}
    spans = lambda i, k: [(s.start, s.end) for s in found[len(ODD) + i][k]]
    assert (spans(0, "email"), spans(1, "ip"), spans(2, "card"), spans(3, "phone")) == ([(7, 18)], [(3, 10), (11, 18)], [(5, 24)], [(5, 23)])
    assert not any(found[0][k] for k in pii.EXACT)
    joined = docs.join(pii.personal_spans(spark, docs), "doc_id").select("doc_id", pii.redacted(F.col("text"), F.concat(*pii.EXACT)).alias("t"))
    assert {r.doc_id: r.t for r in joined.collect()}[len(ODD)] == "é mail [EMAIL] now"


def test_toxicity_of_held_out_texts(spark):
    draw = random.Random(8)
    common, rude = [f"w{i}" for i in range(300)], ["grumbleface", "muckbrain", "dolt"]
    rows = []
    for i in range(600):
        words, toxic = draw.choices(common, k=draw.randrange(5, 80)), int(draw.random() < 0.3)
        rows.append((i, " ".join(draw.sample(words + draw.choices(rude, k=3) * toxic, len(words) + 3 * toxic)), toxic))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows], "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in toxicity.toxicity_scores(spark, docs, labels, F.col("doc_id") % 2 == 0).collect()}
    assert np.mean([(found[i] >= 0.5) == bool(t) for i, _, t in rows if i % 2]) > 0.95
    assert 0 <= found[999] < 0.5
    assert {r.score for r in toxicity.toxicity_scores(spark, docs, labels.limit(0), F.lit(True)).collect()} == {0.0}


def rare_insults(n):
    """Made-up texts, a quarter of them toxic by words that few others have."""
    draw = random.Random(9)
    common, rude = [f"w{i}" for i in range(200)], [f"{chr(97 + i % 26)}{i}grumble" for i in range(60)]
    toxic = [int(i % 4 == 0) for i in range(n)]
    return [(i, " ".join(draw.choices(common, k=30) + draw.choices(rude, k=6) * t), t) for i, t in enumerate(toxic)]


def test_rare_words_have_ratios(spark):
    rows = rare_insults(1200) + [(5000, "seldom w1", 1)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(-1, "seldom"), (-2, "a0grumble"), (-3, "w5"), (-4, "unseen")], "id long, text string")
    marks = spark.createDataFrame([r[::2] for r in rows], "id long, toxic int")
    mean = {-r.id: r.mean for r in toxicity.text_features(spark, docs, marks).where("id < 0").collect()}
    assert mean[2] > mean[1] > 0 and mean[3] < mean[1] and mean[4] == 0


def test_models_learn_from_more_texts_than_the_curve(spark):
    rows = rare_insults(1200)
    docs, labels = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"), spark.createDataFrame([r[::2] for r in rows], "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in toxicity.toxicity_scores(spark, docs, labels, F.col("doc_id") % 3 > 0, per_class=20).collect()}
    assert np.mean([(found[i] >= 0.5) == bool(t) for i, _, t in rows if i % 3 == 0]) > 0.95


def test_long_texts_without_common_words_are_dropped(spark):
    draw = random.Random(6)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    prose = [" ".join(draw.choice(["the", "of", "and", "to", "in", "a", "is", "that"]) if draw.random() < 0.35 else draw.choice(words) for _ in range(200)) for _ in range(30)]
    listed = " ".join(draw.choices(words, k=200))
    kept = {r.doc_id: r.kept for r in quality.quality_verdicts(spark, frame(spark, prose + [listed])).collect()}
    assert all(kept[i] for i in range(30)) and not kept[30]


def test_candidates_without_private_ones_are_not_chosen(spark):
    # the keys are made up for the test
    keys = [f"key: {hashlib.sha256(str(i).encode()).hexdigest()[:30]}" for i in range(60)]
    found = {r.doc_id: r.added for r in pii.personal_spans(spark, frame(spark, keys + ["an antidisestablishmentarianistically long word"])).collect()}
    assert all(len(found[i]) == 1 for i in range(60)) and not found[60]


def test_every_notice_of_a_text_is_found(spark):
    notices = {k: n for k, (n, _) in licences.NOTICES.items()}
    pairs = [(a, b) for a in notices for b in notices if a < b]
    texts = [f"{notices[a]}. Some words between. {notices[b]}." for a, b in pairs]
    found = {r.doc_id: set(r.labels.split(",")) for r in licences.licence_labels(spark, frame(spark, texts)).collect()}
    assert all({a.split(":")[0], b.split(":")[0]} <= found[i] for i, (a, b) in enumerate(pairs))


def test_licence_texts_and_tags_have_labels(spark):
    texts = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated": "mit",
        "// SPDX-License-Identifier: MIT": "mit",
        "# SPDX-License-Identifier: Apache-2.0\nimport os": "apache-2.0",
        "you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published": "gpl",
        "The fee is hereby granted to any person; no liable copy of this software.": "",
    }
    found = {r.doc_id: r.labels for r in licences.licence_labels(spark, frame(spark, list(texts))).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())


def test_every_notice_has_a_telling_word():
    assert all(set(phrase.split()) & set(licences.TELLING) or set(notice.split()) & set(licences.TELLING) for notice, phrase in licences.NOTICES.values())


def test_archives_round_trip(spark):
    page = "<p>é</p>" * 200
    pages = [(1, "u", page), (5, "v\r\nx", page), (3, None, page), (7, "w", None), (8, "w", "short"), (9, "w", "short\r\n\r\n")]
    found = {r.id: r for r in warc.archive_round_trip(spark, spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for i, _, html in pages:
        data = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert bytes(found[i].payload) == (b"" if i in (1, 3) else data)
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {1: 5, 3: 5}


def test_records_have_the_headers_that_the_format_demands():
    page = {"id": 1, "url": "http://a.example/", "digest": "00", "payload_bytes": 3, "payload": b"abc", "refers_to": None}
    for kind, refers_to in (("response", None), ("revisit", 7)):
        headers, payload = warc.parse_record(warc.record_bytes(page | {"record_type": kind, "refers_to": refers_to}))
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", headers["WARC-Date"])
        assert {"WARC-Type", "WARC-Record-ID", "Content-Length"} <= headers.keys()
        assert headers.get("WARC-Profile", "").endswith("identical-payload-digest") == (kind == "revisit")
        assert payload == (b"abc" if kind == "response" else b"")


LONG = {"spaces": " " * 1_000_000, "digits": "7" * 1_000_000, "domains": "a@b" + ".c.dd" * 200_000, "addresses": "some.one@mail.example " * 45_000, "lines": "\n" * 1_000_000}


def test_texts_of_a_million_characters_end_in_time(spark):
    docs = frame(spark, list(LONG.values()))
    found = {name: r for name, r in zip(LONG, sorted(pii.personal_spans(spark, docs).collect(), key=lambda r: r.doc_id))}
    assert len(found["addresses"].email) == 45_000 and len(found["domains"].email) == 1
    assert [(s.start, s.end) for s in found["addresses"].email[::9999]] == [(22 * i, 22 * i + 21) for i in range(0, 45_000, 9999)]
    assert not found["spaces"].email and found["digits"].card == []
    words = {r.doc_id: r.n_words for r in quality.quality_verdicts(spark, docs).collect()}
    assert [words[i] for i in range(5)] == [0, 1, 1, 45_000, 0]
    assert licences.licence_labels(spark, docs).count() == 5


def test_redaction_equals_cutting_the_text(spark):
    draw = random.Random(14)
    rows = []
    for i in range(60):
        text = "".join(draw.choices("ab é\n漢🙂", k=draw.choice([0, 30, 2000, 7000])))
        spans = [(draw.choice(["ip", "token"]), a, min(len(text), a + draw.choice([1, 20, 2500]))) for a in (draw.randrange(len(text)) for _ in range(draw.randrange(9) if text else 0))]
        rows.append((i, text, spans))
    docs = spark.createDataFrame(rows, "id long, text string, spans array<struct<kind:string,start:int,end:int>>")
    found = {r.id: r.t for r in docs.select("id", pii.redacted(F.col("text"), F.col("spans")).alias("t")).collect()}
    for i, text, spans in rows:
        out, at = "", 0
        for kind, a, b in sorted(spans, key=lambda s: (s[1], s[2], s[0])):
            if a >= at:
                out += text[at:a] + f"[{kind.upper()}]"
            at = max(at, b)
        assert found[i] == out + text[at:]


def vocabulary(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def test_prefix_encoding_equals_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    path = vocabulary("word_bpe_49k.json")
    library, draw = Tokenizer.from_file(path), random.Random(2)
    texts = ODD + ["".join(draw.choices("aehinorst'  \n.,É漢İ🙂́\x1c12", k=draw.randrange(90))) for _ in range(300)] + ["a<|endoftext|>b", "th" * 3000]
    for r in bpe.encode_and_decode(spark, frame(spark, texts), path).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_packed_pieces_hold_every_id_once(spark):
    from tokenizers import Tokenizer

    path = vocabulary("byte_bpe_50k.json")
    library, texts = Tokenizer.from_file(path), ODD + ["some words " * n for n in range(60)] + ["a <|endoftext|> b"]
    rows = packing.pack_documents(spark, frame(spark, texts), path, size=64).collect()
    for i, text in enumerate(texts):
        ids, at = library.encode(text or "", add_special_tokens=False).ids + [0], 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], dtype="<u4").tobytes())
            at += r.length
        assert at == len(ids)
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64


def test_packing_patterns_hold_the_whole_histogram():
    histogram = {1: 5000, 100: 7, 513: 20, 511: 3, 1024: 4, 300: 1}
    placed = Counter()
    for lengths, count in packing.shortest_pack_first(histogram, 1024):
        assert sum(lengths) <= 1024
        placed.update({n: k * count for n, k in Counter(lengths).items()})
    assert placed == histogram
