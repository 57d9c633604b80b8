"""Prepare a text corpus for training: from raw documents to packed token sequences.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame that is written as Parquet before the next stage reads
it, so a failed run can go on from the last stage that ended.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbank.llm.jaccard import ngram_jaccard_components
from riverbank.llm.langid import UNDETERMINED, identify_languages
from riverbank.llm.packing import pack_documents
from riverbank.llm.pii import EXACT, personal_spans, redacted
from riverbank.llm.quality import quality_verdicts
from riverbank.llm.tables import saved
from riverbank.sources.tables import read_table

#: Clean texts score well above this share of the usual lowest score, random letters below it.
LEAST_CERTAINTY = 0.6


def _carried(docs: DataFrame, *columns: str) -> DataFrame:
    """The given columns beside the whole row as ``row``, which an operator hands on as the row's id.

    So each row gets its own result, also where ids or whole rows repeat, and nothing has to be joined back.
    """
    return docs.select(F.struct(*docs.columns).alias("row"), *columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are short, repetitive or unlike ordinary text of their language."""
    return quality_verdicts(spark, _carried(docs, "text", "lang"), "row").where("kept").select("row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in none of the known languages, and set ``lang`` to the predicted one.

    A text stays from LEAST_CERTAINTY of the score that 99% of the rightly recognised texts reach.
    """
    rows = _carried(docs, "text", "lang")
    found = saved(spark, identify_languages(spark, rows, rows, "row"), "languages")
    usual = found.where("row.lang = lang_pred").agg(F.percentile_approx("score", 0.01, 10_000)).first()[0] or 0.0
    known = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_CERTAINTY * usual))
    return known.select("row.*", F.col("lang_pred").alias("__lang")).withColumn("lang", F.col("__lang")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one of equal rows."""
    keyed = docs.withColumn("__key", F.xxhash64(*docs.columns))
    kept = ngram_jaccard_components(spark, keyed, "__key").where("__key = component_id").select("__key").distinct()
    return keyed.join(kept, "__key").dropDuplicates(["__key", "doc_id"]).select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    found = personal_spans(spark, _carried(docs, "text"), "row").select("row", F.concat(*EXACT, "added").alias("found"))
    text = redacted(F.col("row.text"), F.col("found"))
    others = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("text", "n_chars")]
    return found.select(*others, text.alias("text")).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise all texts and pack them into sequences of 1024 tokens."""
    return pack_documents(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_text),
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("PII", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
