"""The stages of the corpus pipeline on small tables with repeated ids and rows. All texts are made up for the tests."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, size=120):
    draw = random.Random(seed)
    return " ".join(draw.choice(["the", "of", "and", "to", "in", "a", "is", "that"]) if draw.random() < 0.35 else draw.choice("aeiou") + draw.choice("lmnrst") * draw.randrange(1, 4) + f"{draw.choice('bdfgk')}e" for _ in range(size))


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, "web", len(t or "")) for i, t, lang in rows], SCHEMA)


def test_quality_stage_judges_each_row(spark):
    good = [(i, prose(i), "en") for i in range(30)]
    docs = table(spark, good + [(3, "too short", "en"), (4, None, None), good[5], (None, prose(77), "en")])
    kept = corpus_pipeline.keep_good_text(spark, docs, "")
    assert kept.schema == docs.schema
    assert sorted(map(str, kept.collect())) == sorted(str(r) for r in docs.collect() if r.text and len(r.text) > 20)


def test_texts_in_no_known_language_are_dropped(spark, monkeypatch):
    score = F.when(F.col("row.doc_id") == 201, 0.4).otherwise(0.9)
    lang = F.when(F.col("row.doc_id") == 200, "de").when(F.col("row.doc_id") == 202, "und").otherwise("en")
    monkeypatch.setattr(corpus_pipeline, "identify_languages", lambda spark, docs, *_: docs.select("row", lang.alias("lang_pred"), score.alias("score")))
    docs = table(spark, [(i, "x", "en") for i in range(203)] + [(7, "y", "en")])
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.lang) for r in kept.collect()) == sorted([(i, "de" if i == 200 else "en") for i in range(201)] + [(7, "en")])


def test_one_of_near_copies_and_of_equal_rows_stays(spark):
    text = prose(1)
    rows = [(1, text, "en"), (2, text + " end", "en"), (7, prose(2), "en"), (7, prose(2), "en"), (7, prose(3), "en"), (8, None, "en"), (9, "", "en"), (9, "", "en")]
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_near_copies(spark, table(spark, rows), "").collect()]
    assert len(kept) == 5 and sum(i in (1, 2) for i, _ in kept) == 1
    assert {(7, prose(2)), (7, prose(3)), (8, None), (9, "")} <= set(kept)


def test_redaction_changes_only_its_own_row(spark):
    docs = table(spark, [(1, "write to me.x@ab.org now", "en"), (1, "a clean text of some length", "en"), (2, None, None)]).withColumn("spans", F.lit("kept"))
    found = corpus_pipeline.redact_personal_data(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted((r.doc_id, r.text or "", r.n_chars, r.spans) for r in found.collect()) == [
        (1, "a clean text of some length", 27, "kept"), (1, "write to [EMAIL] now", 20, "kept"), (2, "", None, "kept"),
    ]


def test_whole_run_packs_what_the_stages_keep(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rows = [(i, prose(i), "en") for i in range(80)] + [(100, prose(5), "en"), (101, "short", "en"), (102, "# " * 300, "en"), (103, None, None)]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in packed}
    assert len(ids & {5, 100}) == 1 and ids - {5, 100} == set(range(80)) - {5}
    assert all(r.start == 0 and r.length == r.doc_tokens for r in packed if r.doc_tokens < 100)
