"""Personal data in texts: candidate spans, chosen by gradient-boosted trees.

Exact rules find e-mail and IP addresses, card and phone numbers. Wider patterns propose more spans, such as access
tokens and numbers in local formats, which may overlap. Boosted trees judge these by their format and by the text
before them. The trees are fitted on counts of candidates per combination of features, so the driver sees at most
2 ** len(FEATURES) rows whatever the corpus. A candidate is chosen if PRECISION of the candidates with its score are
private by the training rule. Matching, scoring and redaction are built-in column expressions.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbank.llm.columns import let
from riverbank.llm.tables import saved

_LOCAL = "[A-Za-z0-9._%+-]"
#: Exact kinds: a cheap test whether a text can hold one, and the pattern. Runs are entered at their start only,
#: which keeps long runs linear.
EXACT = {
    "email": ("@", rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (r"[0-9]\.[0-9]", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": (r"[0-9](?:[ -]?[0-9]){15}", r"[0-9][0-9 -]*[0-9]"),
    "phone": (r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]"),
}
#: Proposed kinds, in the same form.
PROPOSED = {
    "number": (r"[0-9]{3}[ .)-]{1,2}[0-9]{3}", r"\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])"),
    "token": (r"[A-Za-z0-9_-]{24}", r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}+"),
}
#: Features of a candidate span ``s`` (value, before): yes-or-no questions on format and context.
FEATURES = {
    "digits": lambda s: s["value"].rlike("[0-9]"),
    "many digits": lambda s: s["value"].rlike("(?:[0-9][^0-9]*){8}"),
    "letters": lambda s: s["value"].rlike("[A-Za-z]"),
    "hexadecimal": lambda s: s["value"].rlike(r"^[0-9a-f-]+\z"),
    "long": lambda s: F.length(s["value"]) >= 32,
    "quoted": lambda s: s["before"].rlike(r"[\x22'`]\z"),
    "named": lambda s: s["before"].rlike(r"(?i)(?:token|key|secret|password|phone|tel|call|card|account)\W*\z"),
    "mixed": lambda s: s["value"].rlike("[0-9][A-Za-z]+[0-9]"),
}
TREES, RATE, PRECISION = 24, 0.4, 0.9
#: Scores equal to this many decimals are one group.
DIGITS = 6
#: Spans are gathered from so many pieces of text at once; an array that grows span by span is copied each time.
BLOCK = 256
#: Texts are redacted in blocks of so many code points.
TEXT_BLOCK = 2000
SPAN = "struct<kind:string,start:int,end:int,value:string,before:string>"


def _starts(sizes: Column) -> Column:
    """The sum of all sizes before each one."""
    return F.aggregate(sizes, F.array(F.lit(0)), lambda found, n: F.concat(found, F.array(F.element_at(found, -1) + n)))


def _spans(text: Column, kind: str, likely: str, pattern: str) -> Column:
    """Matches of ``pattern`` from left to right, with their places in code points and the text before them."""
    pieces = F.split(F.regexp_replace(text, pattern, "\x01$0\x01"), "\x01", -1)
    none = F.array().cast(f"array<{SPAN}>")

    def step(state: Column, piece: Column) -> Column:
        end = state["end"] + F.length(piece)
        span = F.struct(F.lit(kind).alias("kind"), state["end"].alias("start"), end.alias("end"), piece.alias("value"), state["before"].alias("before"))
        return F.struct(end.alias("end"), ~state["inside"], F.right(piece, F.lit(24)), F.when(state["inside"], F.concat(state["found"], F.array(span))).otherwise(state["found"])).cast(
            f"struct<end:int,inside:boolean,before:string,found:array<{SPAN}>>"
        )

    def of_block(found: Column, start: Column, i: Column) -> Column:
        # every other piece is a match, and blocks have an even number of pieces, so each begins outside a match
        before = F.coalesce(F.right(F.get(found, i * BLOCK - 1), F.lit(24)), F.lit(""))
        state = F.struct(start.alias("end"), F.lit(False).alias("inside"), before.alias("before"), none.alias("found"))
        return F.aggregate(F.slice(found, i * BLOCK + 1, F.lit(BLOCK)), state.cast(f"struct<end:int,inside:boolean,before:string,found:array<{SPAN}>>"), step, lambda s: s["found"])

    def of_pieces(found: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor((F.size(found) - 1) / BLOCK).cast("int"))
        sizes = F.transform(blocks, lambda i: F.length(F.array_join(F.slice(found, i * BLOCK + 1, F.lit(BLOCK)), "")))
        return F.flatten(F.zip_with(blocks, F.slice(_starts(sizes), F.lit(1), F.size(blocks)), lambda i, start: of_block(found, start, i)))

    return F.when(text.rlike(likely), let(pieces, of_pieces)).otherwise(none)


def _valid(span: Column, kind: str) -> Column:
    """Whether a match of an exact kind passes its check."""
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(span["value"], r"\."), lambda p: F.length(F.regexp_replace(p, "^0+", "")) <= 3) & F.forall(F.split(span["value"], r"\."), lambda p: F.coalesce(p.try_cast("int"), F.lit(0)) <= 255)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    if kind == "card":
        doubled = lambda d, i: F.when(i % 2 == 0, d).otherwise(F.when(d > 4, d * 2 - 9).otherwise(d * 2))
        luhn = lambda d: F.aggregate(F.transform(F.transform(F.split(F.reverse(d), ""), lambda x: x.try_cast("int")), doubled), F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10 == 0
        return F.length(digits).between(16, 19) & let(F.substring(digits, 1, 20), luhn)
    return F.lit(True)


def _check(kind: str):
    return lambda span: _valid(span, kind)


def _found(text: Column) -> Column:
    # the marker of matches must not be in the text; separators beside another separator end a card number
    clean = F.replace(text, F.lit("\x01"), F.lit("\x02"))
    cards = lambda t: F.regexp_replace(t, "[ -](?=[ -])|(?<=[ -])[ -]", "\x02")

    def of(t: Column) -> Column:
        within = {k: F.when(t.rlike(p[0]), cards(t)).otherwise("") if k == "card" else t for k, p in EXACT.items()}
        exact = [F.filter(_spans(within[k], k, *p), _check(k)).alias(k) for k, p in EXACT.items()]
        return F.struct(*exact, F.concat(*[_spans(t, k, *p) for k, p in PROPOSED.items()]).alias("proposed"))

    return let(clean, of)


def fit_trees(cells: list[tuple[tuple[bool, ...], int, int]]) -> tuple[list[tuple[int, int, list[float]]], float, list[float]]:
    """Boosted trees of two questions each, from (features, candidates, private ones) cells; bias and chosen scores too."""
    total, private = sum(n for _, n, _ in cells), sum(p for *_, p in cells)
    if not 0 < private < total:
        return [], 0.0, [0.0] if private else []
    bias = math.log(private / (total - private))
    score, trees = [bias] * len(cells), []
    for _ in range(TREES):
        shares = [1 / (1 + math.exp(-s)) for s in score]
        best = None
        for a in range(len(FEATURES)):
            for b in range(a, len(FEATURES)):
                slope, curve = [0.0] * 4, [1.0] * 4
                for (x, n, p), share in zip(cells, shares):
                    leaf = 2 * x[a] + x[b]
                    slope[leaf] += p - n * share
                    curve[leaf] += n * share * (1 - share)
                gain = sum(g * g / h for g, h in zip(slope, curve))
                if best is None or gain > best[0] + 1e-9:
                    best = gain, a, b, [RATE * g / h for g, h in zip(slope, curve)]
        trees.append(best[1:])
        score = [s + best[3][2 * x[best[1]] + x[best[2]]] for s, (x, *_) in zip(score, cells)]
    groups = {}
    for s, (_, n, p) in zip(score, cells):
        more, found = groups.get(round(s, DIGITS), (0, 0))
        groups[round(s, DIGITS)] = n + more, p + found
    return trees, bias, [s for s, (n, p) in sorted(groups.items()) if p >= PRECISION * n]


def _score(span: Column, trees, bias: float) -> Column:
    answers = F.array(*[f(span) for f in FEATURES.values()])

    def total(x: Column) -> Column:
        parts = [F.when(x[a], F.when(x[b], leaf[3]).otherwise(leaf[2])).otherwise(F.when(x[b], leaf[1]).otherwise(leaf[0])) for a, b, leaf in trees]
        return sum(parts, F.lit(bias))

    return let(answers, total)


def personal_spans(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of personal data in every text, one row per row.

    Returns ``id_column``, an array column for each exact kind and ``added``, the proposed spans that the trees chose.
    A span has kind, start, end (exclusive, in code points) and value. A null or empty text has none.
    """
    rows = docs.select(F.col(id_column).alias("id"), _found(F.coalesce(F.col(text_column).cast("string"), F.lit(""))).alias("f")).select("id", "f.*")
    rows = saved(spark, rows, "spans")
    span = F.col("s")
    # training rule: private if its name says so, or if an exact kind covers it
    exact = F.concat(*EXACT)
    candidates = rows.select(F.explode("proposed").alias("s"), exact.alias("exact"))
    covered = F.exists("exact", lambda e: (e["start"] <= span["start"]) & (e["end"] >= span["end"]))
    answers = F.array(*[f(span) for f in FEATURES.values()])
    cells = candidates.groupBy(answers.alias("x")).agg(F.count("*").alias("n"), F.count_if(covered | FEATURES["named"](span) | FEATURES["quoted"](span)).alias("p")).orderBy("x").collect()
    trees, bias, scores = fit_trees([(tuple(c.x), c.n, c.p) for c in cells])
    near = lambda x: F.exists(F.array(*map(F.lit, scores)), lambda s: F.abs(x - s) < 10.0**-DIGITS)
    chosen = F.filter("proposed", lambda s: let(_score(s, trees, bias), near)) if scores else F.slice("proposed", 1, 0)
    return rows.select(F.col("id").alias(id_column), *EXACT, chosen.alias("added"))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""

    def of_block(ordered: Column, block: Column, i: Column) -> Column:
        first = i * TEXT_BLOCK
        # a span that began in an earlier block may reach into this one
        earlier = F.array_max(F.transform(F.filter(ordered, lambda s: s["start"] < first), lambda s: s["end"]))
        start = F.struct(F.greatest(F.coalesce(earlier, F.lit(0)), first).alias("at"), F.lit("").alias("out"))

        def step(state: Column, s: Column) -> Column:
            fresh = s["start"] >= state["at"]
            before = F.substring(block, state["at"] - first + 1, s["start"] - state["at"])
            return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(fresh, F.concat(state["out"], before, F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise(state["out"]).alias("out"))

        own = F.filter(ordered, lambda s: (s["start"] >= first) & (s["start"] < first + TEXT_BLOCK))
        return F.aggregate(own, start, step, lambda s: F.concat(s["out"], F.substring(block, s["at"] - first + 1, F.lit(TEXT_BLOCK))))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{TEXT_BLOCK}}}"), F.lit(0))
    whole = let(ordered, lambda o: F.array_join(F.transform(blocks, lambda block, i: of_block(o, block, i)), ""))
    return F.when(F.size(spans) == 0, text).otherwise(whole)
