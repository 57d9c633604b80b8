"""The operators applied to whole stored tables, each a function of (spark, tables folder).

Vocabulary files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbank.llm.bpe import encode_and_decode
from riverbank.llm.filteraudit import audit_filters, failed_filters
from riverbank.llm.jaccard import ngram_jaccard_components
from riverbank.llm.langid import identify_languages
from riverbank.llm.licences import licence_labels
from riverbank.llm.packing import pack_documents
from riverbank.llm.pii import EXACT, personal_spans
from riverbank.llm.quality import quality_verdicts
from riverbank.llm.search import top_inner_products
from riverbank.llm.tokenfiles import read_token_files, write_token_files
from riverbank.llm.toxicity import toxicity_scores
from riverbank.llm.warc import archive_round_trip
from riverbank.sources.tables import read_table
from riverbank.streaming.workdir import work_dir


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents: 4-word n-grams, similarity 0.85 or more."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return ngram_jaccard_components(spark, docs, shingle_words=4, percent=85)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts and keep-or-drop verdict of every document."""
    return quality_verdicts(spark, read_table(spark, folder, "documents", ["doc_id", "text", "lang"]))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents, by id, is held out from training."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "lang"])
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    found = identify_languages(spark, docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a third of the documents, by id, is held out from training."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    docs, labels = read_table(spark, folder, "documents", ["doc_id", "text"]), read_table(spark, folder, "labels", ["doc_id", "toxic"])
    found = toxicity_scores(spark, docs, labels, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def word_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with the word-level vocabulary and decoded again."""
    return encode_and_decode(spark, read_table(spark, folder, "documents", ["doc_id", "text"]), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(spark, read_table(spark, folder, "documents", ["doc_id", "text"]), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back by byte range."""
    found = archive_round_trip(spark, read_table(spark, folder, "pages", ["page_id", "url", "html"]))
    return found.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of one in 20 embeddings among all others."""
    return top_inner_products(spark, read_table(spark, folder, "embeddings", ["vec_id", "embedding"]), F.col("vec_id") % 20 == 0, 20)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return licence_labels(spark, read_table(spark, folder, "documents", ["doc_id", "text"]))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_spans(spark, read_table(spark, folder, "documents", ["doc_id", "text"]))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    added = F.array_sort(F.transform("added", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))
    return found.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in EXACT],
        F.sha2(listed(F.concat(*EXACT)), 256).alias("base_sha256"),
        F.concat_ws(",", F.nullif(listed(F.concat(*EXACT)), F.lit("")), F.nullif(listed(added), F.lit(""))).alias("spans"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove of every source, at each step of every order."""
    docs, labels = read_table(spark, folder, "documents", ["doc_id", "text", "source"]), read_table(spark, folder, "labels", ["doc_id", "quality", "toxic"])
    return audit_filters(failed_filters(docs, labels))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and ids in compressed token files, read back from them."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    index = write_token_files(spark, read_table(spark, folder, "documents", ["doc_id", "text"]), vocabulary, work_dir(spark, "tokens"))
    return read_token_files(spark, index).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
