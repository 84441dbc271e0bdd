"""The filter audit against applying every order of filters to every document, one by one."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

from relata.llm import filter_audit

DOCS, LABELS = "doc_id long, text string, lang string, good string", "doc_id long, quality int, toxic int"


def expected(docs: list[tuple], labels: list[tuple]) -> dict:
    """Counts by part, order and step, as (kept, removed, redundant, unique, good, toxic)."""
    first, known, result = {}, {i: (q == 1, t == 1) for i, q, t in labels if i is not None}, {}
    for i, text, *_ in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    failing = []
    for i, text, lang, _ in docs:
        text = text or ""
        words = text.encode().split()
        fails = {f for f, fail in zip("ABCDE", (
            len(words) < 100, 100 * len(set(words)) < 80 * len(words),
            100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text), bool(set("#$%&*|") & set(text)),
            i is not None and i > first[text])) if fail}
        failing.append((lang or "", fails, *known.get(i, (False, False))))
    for part in {f[0] for f in failing}:
        rest = [f for f in failing if f[0] == part]
        for order in permutations("ABCDE"):
            left = rest
            for k, f in enumerate(order):
                gone = [x for x in left if f in x[1]]
                left = [x for x in left if f not in x[1]]
                result[part, "".join(order), k + 1] = (
                    len(left), len(gone), sum(f in x[1] for x in rest) - len(gone),
                    sum(x[1] == {f} for x in rest), sum(x[2] for x in gone), sum(x[3] for x in gone))
    return result


def test_counts_match_applying_the_filters_one_by_one(spark):
    draw = random.Random(4)
    def text():
        words = [draw.choice("abcdefgh") * draw.randint(1, 30) for _ in range(draw.choice([20, 99, 100, 150]))]
        text = " ".join(w.upper() if draw.random() < 0.12 else w for w in words)
        return text + draw.choice(["", " é漢", "\x85|", " #"])
    texts = [text() for _ in range(60)] + [None, "", "É" * 9 + "A", "A" * 9]
    docs = [(i, draw.choice(texts), draw.choice(["en", "de", None, ""]), "x") for i in range(200)]
    docs += [docs[5], docs[5], (None, "é", None, None), (None, texts[0], "en", None)]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 200, 2)] + [(None, 1, 1), (1, 1, 1)]
    got = filter_audit.audit(filter_audit.marked_documents(
        spark.createDataFrame(docs, DOCS).repartition(5), spark.createDataFrame(labels, LABELS))).collect()
    want, worth = expected(docs, labels), Counter()
    assert len(got) == len(want) == 600 * 3
    for (part, order, k), counts in want.items():
        worth[part, order[k - 1]] += counts[1]
    for r in got:
        assert tuple(r)[3:9] == want[r.part, r.filter_order, r.step]
        assert r.shapley == worth[r.part, r.filter_order[r.step - 1]]


def test_more_parts_than_a_task_holds_and_no_rows(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "PARTS", 3)
    marked = spark.createDataFrame([(str(i % 20), i % 4, None, True) for i in range(200)],
                                   "part string, mask int, good boolean, toxic boolean")
    got = filter_audit.audit(marked, "AB")
    assert got.count() == 20 * 4 and got.agg({"removed": "sum"}).first()[0] == 2 * 150
    assert filter_audit.audit(marked.limit(0), "AB").count() == 0
