"""Licence scan with a positional index of rare words.

The vocabulary is the words of short licence notices. Each notice is looked up by those words of its mandatory phrase
that the fewest texts have, so that a text with several notices has places of each. A posting says where a notice has a word; text place minus notice place is where the notice would
start, and places that several words agree on are candidates. A candidate counts if the notice's mandatory phrase
stands there word for word. Three plain phrases are located in every text besides.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbank.llm.columns import let
from riverbank.llm.tables import saved

#: Characters between words: ASCII signs. Everything else belongs to a word.
SIGNS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Phrases located in every text, and their labels.
PHRASES = {"cc-by": ["cc", "by"], "gpl": ["general", "public", "license"], "reserved": ["all", "rights", "reserved"]}
#: Notices: their words, and the phrase in them that must be there. What stands before a colon is the label, so that one
#: licence may have several: the line that refers to it, the opening of its text, and the tag of source files.
NOTICES = {
    "apache-2.0": ("licensed under the apache license version 2 0", "apache license version 2"),
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    "cc-by-4.0": ("licensed under cc by 4 0", "cc by 4"),
    "cc-by-nc-4.0": ("licensed under cc by nc 4 0", "cc by nc 4"),
    "cc-by-sa-4.0": ("licensed under cc by sa 4 0", "cc by sa 4"),
    "cc0-1.0": ("dedicated to the public domain under cc0 1 0", "cc0 1"),
    "gpl-2.0": ("licensed under the gnu general public license version 2", "general public license version 2"),
    "gpl-3.0": ("licensed under the gnu general public license version 3", "general public license version 3"),
    "lgpl": ("licensed under the gnu lesser general public license", "lesser general public license"),
    "mit": ("released under the mit license", "mit license"),
    "mpl-2.0": ("subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    "apache-2.0:text": ("apache license version 2 0 january 2004 terms and conditions for use reproduction and distribution", "version 2 0 january 2004"),
    "gpl:text": ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "redistribute it and or modify it under the terms of the gnu general public license"),
    "isc:text": ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "distribute this software for any purpose with or without fee"),
    "mit:text": ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "hereby granted free of charge to any person obtaining a copy"),
    "unlicense:text": ("this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    "zlib:text": ("this software is provided as is without any express or implied warranty in no event will the authors be held liable", "in no event will the authors be held liable"),
    "agpl-3.0:tag": ("spdx license identifier agpl 3 0", "spdx license identifier agpl 3"),
    "apache-2.0:tag": ("spdx license identifier apache 2 0", "spdx license identifier apache 2"),
    "bsd:tag": ("spdx license identifier bsd 3 clause", "spdx license identifier bsd"),
    "gpl-2.0:tag": ("spdx license identifier gpl 2 0", "spdx license identifier gpl 2"),
    "gpl-3.0:tag": ("spdx license identifier gpl 3 0", "spdx license identifier gpl 3"),
    "isc:tag": ("spdx license identifier isc", "spdx license identifier isc"),
    "lgpl:tag": ("spdx license identifier lgpl", "spdx license identifier lgpl"),
    "mit:tag": ("spdx license identifier mit", "spdx license identifier mit"),
    "mpl-2.0:tag": ("spdx license identifier mpl 2 0", "spdx license identifier mpl 2"),
}
#: Each notice and phrase has one of these words; other texts need no closer look.
TELLING = ["license", "licensed", "cc", "cc0", "reserved", "forms", "hereby", "fee", "unencumbered", "liable"]
#: Words of each mandatory phrase that are looked up, rarest first.
LOOKED_UP = 2

_VOCABULARY = sorted({w for notice, _ in NOTICES.values() for w in notice.split()})


def _places(words: Column, phrase: list[str]) -> Column:
    """Where the words of ``phrase`` stand one after the other."""
    starts = F.filter(F.transform(words, lambda w, i: F.when(w == phrase[0], i)), lambda i: i.isNotNull())
    follow = lambda i: [F.get(words, i + n) == w for n, w in enumerate(phrase) if n]
    return F.filter(starts, lambda i: F.coalesce(F.forall(F.array(*follow(i)), lambda x: x), F.lit(False)))


def _postings(spark: SparkSession, weight: dict[str, float]) -> DataFrame:
    """Places in each notice of the words that it is looked up by, and these words together."""
    rows = []
    for label, (notice, phrase) in NOTICES.items():
        rare = sorted(phrase.split(), key=lambda w: (-weight[w], w))[:LOOKED_UP]
        rows += [(label, w, i, rare) for i, w in enumerate(notice.split()) if w in rare]
    return spark.createDataFrame(rows, "label string, word string, at int, rare array<string>")


def _mandatory(label: Column) -> Column:
    """The words of the notice's mandatory phrase with their places in the notice."""
    of = F.lit(None).cast("array<struct<word:string,at:int>>")
    for name, (notice, phrase) in NOTICES.items():
        words, key = notice.split(), phrase.split()
        start = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
        of = F.when(label == name, F.array(*[F.struct(F.lit(w).alias("word"), F.lit(start + i).alias("at")) for i, w in enumerate(key)])).otherwise(of)
    return of


def licence_labels(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find licence phrases and notices in every text, one row per row.

    Returns ``id_column``, n_words, n_base (places of PHRASES), first_word and last_word (smallest and largest of
    their starts, else null), base_labels, labels (those of notices too; both sorted and comma-joined) and score (0
    to 1, the share of a notice's word weight found at its best place; 1 for a phrase). A null text has no words.
    """
    def scan(words: Column) -> Column:
        found = F.array_intersect(words, F.array(*map(F.lit, _VOCABULARY)))
        marked = F.exists(words, lambda w: w.isin(TELLING))
        spots = F.filter(F.transform(words, lambda w, i: F.named_struct(F.lit("word"), w, F.lit("at"), i)), lambda s: s["word"].isin(_VOCABULARY))
        phrases = [F.when(marked, _places(words, p)).otherwise(F.array().cast("array<int>")).alias(k) for k, p in PHRASES.items()]
        return F.struct(F.size(words).cast("long").alias("n_words"), found.alias("present"), F.when(marked, spots).alias("spots"), *phrases)

    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text_column).cast("string"), F.lit(""))), SIGNS), "")
    rows = docs.select(F.col(id_column).alias("id"), let(words, scan).alias("s")).select(F.monotonically_increasing_id().alias("row"), "id", "s.*")
    rows = saved(spark, rows, "licence-words")

    counts = {r.word: r.n for r in rows.select(F.explode("present").alias("word")).groupBy("word").agg(F.count("*").alias("n")).collect()}
    total = max(rows.count(), 1)
    weight = {w: math.log((1 + total) / counts.get(w, 1)) for w in _VOCABULARY}
    weights = F.create_map(*[x for w in _VOCABULARY for x in (F.lit(w), F.lit(weight[w]))])

    marked = rows.where("spots is not null")
    looked_up = marked.select("row", "present", F.explode("spots").alias("spot")).select("row", "present", "spot.*").toDF("row", "present", "word", "place")
    starts = looked_up.join(F.broadcast(_postings(spark, weight)), "word").where(F.size(F.array_except("rare", "present")) == 0)
    starts = starts.groupBy("row", "label", (F.col("place") - F.col("at")).alias("start")).agg(F.count("*").alias("agree")).where("agree > 1")
    candidates = starts.join(marked.select("row", "spots"), "row")
    stands = lambda w: F.array_contains("spots", F.named_struct(F.lit("word"), w["word"], F.lit("at"), (w["at"] + F.col("start")).cast("int")))
    verified = candidates.where(F.forall(_mandatory(F.col("label")), stands))
    notice = F.create_map(*[x for k, (text, _) in NOTICES.items() for x in (F.lit(k), F.array(*[F.struct(F.lit(w).alias("word"), F.lit(i).alias("at")) for i, w in enumerate(text.split())]))])
    summed = lambda words: F.aggregate(words, F.lit(0.0), lambda a, w: a + weights[w["word"]])
    share = let(notice[F.col("label")], lambda n: summed(F.filter(n, stands)) / summed(n))
    notices = verified.groupBy("row").agg(F.collect_set(F.substring_index("label", ":", 1)).alias("notices"), F.max(share).alias("share"))

    base = F.flatten(F.array(*[F.col(f"`{k}`") for k in PHRASES]))
    labels = F.filter(F.array(*[F.when(F.size(f"`{k}`") > 0, F.lit(k)) for k in sorted(PHRASES)]), lambda x: x.isNotNull())
    return rows.join(notices, "row", "left").select(
        F.col("id").alias(id_column), "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(base).cast("long").alias("first_word"), F.array_max(base).cast("long").alias("last_word"),
        F.array_join(labels, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(labels, F.coalesce("notices", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size(labels) > 0, 1.0).otherwise(F.coalesce(F.least("share", F.lit(1.0)), F.lit(0.0))).alias("score"),
    )
