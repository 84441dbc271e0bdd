"""Spelling variants against comparing all pairs of words.  All words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from relata.llm import spelling


def near(a: str, b: str) -> bool:
    """Whether one letter inserted, deleted or replaced turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    forms, sizes = {}, {}
    for w, n in counts.items():
        others = [x for x in counts if near(w, x)]
        sizes[w] = len(others)
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        forms[w] = best if best and counts[best] >= 5 * n else None
    def root(w):
        return root(forms[w]) if forms[w] else w
    return {w: (forms[w], root(w), n, sizes[w], counts.get(forms[w])) for w, n in counts.items()}


def test_variants_match_comparing_all_pairs(spark):
    draw, counts = random.Random(7), {}
    for _ in range(60):
        word = "".join(draw.choices("abcéßÿ", k=draw.randint(6, 9)))
        for n in (6000, 900, 60, 12, 12, 5):
            counts.setdefault(word, n)
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", "a", "é", word[at] + "b"]) + word[at + 1:]
            word = word if len(word) > 5 else word + "cab"
    counts |= {"abcdefg": 5, "bacdefg": 5, "a" * 3000: 5, "a" * 2999: 30}
    got = spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    want = expected(counts)
    assert len(got) == len(want) and sum(w[1] != w[0] and w[0] is not None for w in want.values()) > 10
    for r in got:
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == want[r.word]


def test_words_of_whole_texts_are_counted(spark, monkeypatch):
    monkeypatch.setattr(spelling, "WORDS_AT_ONCE", 10)
    texts = ["Rivers, RIVERS rivérs É" * 3, None, "", "stones7stones_STONES" * 4, "x" * 5 + " ÉCOLES écoles"] * 2
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    counts = Counter()
    for t in texts:
        counts.update(re.findall("[A-Za-zÀ-ÿ]{6,}", (t or "").encode().lower().decode()))
    got = {r.word: r.n for r in spelling.word_counts(docs).collect()}
    assert got == {w: n for w, n in counts.items() if n >= 5} and len(got) >= 3
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
