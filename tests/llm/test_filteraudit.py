"""The filter audit against the plain removal of documents, filter by filter. All texts are made up for the test."""

import random
import re
from collections import Counter
from itertools import permutations

from riverbank.llm.filteraudit import FILTERS, STEP_COLUMNS, audit_filters, failed_filters, share_weights


def plain_audit(docs, labels):
    """Every order applied document by document."""
    fails = {}
    for i, (doc_id, text, _) in enumerate(docs):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copy = doc_id is not None and any(d is not None and d < doc_id and (t or "") == text for d, t, _ in docs)
        checks = len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), re.search(r"[#$%&*|]", text), copy
        fails[i] = {k for k, failed in zip(FILTERS, checks) if failed}
    rows, total = {}, Counter()
    for part in {p or "" for *_, p in docs}:
        members = [i for i, (*_, p) in enumerate(docs) if (p or "") == part]
        for order in map("".join, permutations(FILTERS)):
            left = members
            for step, k in enumerate(order, 1):
                gone = [i for i in left if k in fails[i]]
                left = [i for i in left if k not in fails[i]]
                lost = [sum(labels.get(docs[i][0], (0, 0))[j] == 1 for i in gone) for j in (0, 1)]
                all_failing = sum(k in fails[i] for i in members)
                rows[part, order, step] = [len(left), len(gone), all_failing - len(gone), sum(fails[i] == {k} for i in members), *lost]
                total[part, k] += len(gone)
    return {key: [*row, total[key[0], key[1][key[2] - 1]]] for key, row in rows.items()}


def test_audit_equals_plain_removal(spark):
    draw = random.Random(3)
    many = [f"w{i}" for i in range(900)]
    texts = [" ".join(draw.choices(many[: draw.choice([5, 900])], k=draw.choice([3, 199, 200, 260]))) + draw.choice(["", " #", " A" * 60]) for _ in range(60)]
    docs = [(i, draw.choice(texts), draw.choice(["web", "books", None])) for i in range(150)]
    docs += [(500, None, ""), (501, "", "web"), (502, " \t" * 30_000, "web"), (None, texts[0], "web"), (3, docs[3][1], "web"), (3, "x", None)]
    labels = {i: (draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 150, 2)}
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, source string, part string")
    known = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int")
    found = audit_filters(failed_filters(frame, known)).collect()
    expected = plain_audit(docs, labels)
    assert len(found) == len(expected)
    assert {(r.part, r.filter_order, r.step): [r[c] for c in STEP_COLUMNS] for r in found} == expected


def test_shares_add_up_to_the_total():
    for players in (2, 3, 5):
        weights = share_weights(players)
        assert [sum(w[s] for w in weights) for s in range(1, 1 << players)] == [0] * ((1 << players) - 2) + [1]


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit_filters(failed_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))).count() == 0
