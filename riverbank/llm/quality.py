"""Quality rules: repetition counts, and distance of a text's make-up from that of ordinary text in its language.

Each document gets two histograms, one of character classes and one of common words, with one more class for all
other words. The references are the same histograms summed over all documents of each language. A document is kept
if, for its closest language, the Jensen-Shannon distance of both is within bounds. A short text strays further by
chance, so its bound for words is wider. Everything runs as built-in column expressions.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbank.llm.columns import SPACE, let, plain_words
from riverbank.llm.tables import saved

#: Common words of each language a reference is built for.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit"],
    "en": ["the", "of", "and", "to", "in", "a", "is", "that"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los"],
    "fr": ["de", "la", "le", "et", "les", "des", "un", "du"],
}
#: Character classes; all other characters form one more class.
CHARACTER_CLASSES = {"symbols": r"[#*$%&|<>]", "capitals": "[A-Z]", "other signs and digits": "[0-9!?.,;:()=_/@+-]"}
MIN_WORDS = 50
#: Largest Jensen-Shannon distances (0 to 1) of a kept document.
MAX_CHARACTER_DISTANCE = 0.30
MAX_WORD_DISTANCE = 0.20
#: By chance alone, the squared word distance of a text of n words is up to this much over n higher.
WORD_CHANCE = 2.5

_WORDS = sorted({w for words in COMMON_WORDS.values() for w in words})


def _repeated(words: Column) -> Column:
    """Words inside three-word windows that the text has at least twice."""

    bits = 30  # of a packed sort key, for the window's place; the others hold the top of its hash

    def covered(windows: Column) -> Column:
        same = lambda x, y: F.coalesce(x == y, F.lit(False))
        packed = F.sort_array(F.transform(windows, lambda h, i: F.shiftleft(F.shiftright(h, bits), bits).bitwiseOR(i.cast("long"))))
        top = lambda x: F.shiftright(x, bits)
        likely = let(packed, lambda s: F.filter(s, lambda x, i: same(top(x), top(F.get(s, i - 1))) | same(top(x), top(F.get(s, i + 1)))))
        places = F.transform(likely, lambda x: x.bitwiseAND(F.lit((1 << bits) - 1)).cast("int"))
        ordered = F.sort_array(F.transform(places, lambda i: F.struct(F.get(windows, i).alias("h"), i.alias("i"))))
        twice = lambda s: F.filter(s, lambda x, i: same(x["h"], F.get(s, i - 1)["h"]) | same(x["h"], F.get(s, i + 1)["h"]))
        starts = let(ordered, lambda s: F.sort_array(F.transform(twice(s), lambda x: x["i"])))
        steps = let(starts, lambda p: F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, x: a + x)

    heads = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    windows = F.transform(heads, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return let(windows, lambda t: F.when(F.size(F.array_distinct(t)) == F.size(t), F.lit(0).cast("long")).otherwise(covered(t)))


def _measures(text: Column) -> Column:
    def of_words(words: Column) -> Column:
        common = F.filter(words, lambda w: w.isin(_WORDS))
        counts = let(common, lambda c: F.array(*[(F.size(c) - F.size(F.array_remove(c, w))).cast("double") for w in _WORDS], (F.size(words) - F.size(c)).cast("double")))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated(words).alias("n_repeat_words"),
            counts.alias("common"),
        )

    return let(plain_words(text), of_words)


def text_measures(docs: DataFrame, text_column: str, kept: list[str]) -> DataFrame:
    """Counts and histograms of each text, beside the columns ``kept``; a null text counts as empty."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    classes = [F.regexp_count(text, F.lit(p)).cast("double") for p in CHARACTER_CLASSES.values()]
    measured = docs.select(
        *kept,
        _measures(text).alias("m"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.array(*classes).alias("classes"),
    )
    rest = F.greatest(F.col("m.word_chars") - F.aggregate("classes", F.lit(0.0), lambda a, x: a + x), F.lit(0.0))
    return measured.select(*kept, "m.*", F.col("classes")[0].cast("long").alias("n_symbols"), "n_dup_lines", F.concat("classes", F.array(rest)).alias("characters"))


def _distance(histogram: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance of a histogram from reference shares; null for an empty histogram."""
    shares = F.array(*[F.lit(float(x)) for x in reference])
    part = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)

    def spread(total: Column) -> Column:
        terms = F.zip_with(histogram, shares, lambda n, q: part(n / total, (n / total + q) / 2) + part(q, (n / total + q) / 2))
        return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))

    return let(F.nullif(F.aggregate(histogram, F.lit(0.0), lambda a, x: a + x), F.lit(0.0)), spread)


def quality_verdicts(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """Judge every document; one row per input row.

    Returns ``id_column``, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept and
    distance (characters, from the closest language). A null or empty text has no words and fails. Without any
    document in a known language there is no reference, and only the base rules count. Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(lang_column).alias("lang"))
    rows = saved(spark, text_measures(rows, "text", ["id", "lang"]), "measures")
    sums = [F.sum(F.col(c)[i]).alias(f"{c}{i}") for c, n in (("characters", len(CHARACTER_CLASSES) + 1), ("common", len(_WORDS) + 1)) for i in range(n)]
    per_text = rows.where(F.col("lang").isin(*COMMON_WORDS)).groupBy("lang").agg(*sums).orderBy("lang").collect()
    verdicts = []
    for row in per_text:
        counts = {c: [row[f"{c}{i}"] for i in range(n)] for c, n in (("characters", len(CHARACTER_CLASSES) + 1), ("common", len(_WORDS) + 1))}
        if not all(map(math.fsum, counts.values())):
            continue
        far = [_distance(F.col(c), [x / math.fsum(v) for x in v]) for c, v in counts.items()]
        usual = F.sqrt(MAX_WORD_DISTANCE**2 + WORD_CHANCE / F.greatest("n_words", F.lit(MIN_WORDS)))
        within = (far[0] <= MAX_CHARACTER_DISTANCE) & (far[1] <= usual)
        verdicts.append(F.struct(F.coalesce(~within, F.lit(True)).alias("far"), far[0].alias("characters"), far[1].alias("words")))
    closest = F.array_min(F.array(*verdicts)) if verdicts else F.struct(F.lit(False).alias("far"), F.lit(None).cast("double").alias("characters"), F.lit(None).cast("double").alias("words"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = rows.select("id", *counts, failed.alias("base_failed"), closest.alias("closest"))
    return judged.select(
        F.col("id").alias(id_column), *counts, "base_failed", (~F.col("base_failed") & ~F.col("closest.far")).alias("kept"),
        F.col("closest.characters").alias("character_distance"), F.col("closest.words").alias("word_distance"),
    )
