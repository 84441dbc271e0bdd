"""Toxicity: held-out accuracy, whole texts, and odd rows.  All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from relata.llm import toxicity

WORDS = [a + b for a in "ka lo mi ren tus vol".split() for b in "ba do fi gu len sar ton".split()]
INSULTS = {"en": ["blorker", "snazwit"], "de": ["gnurfel", "quatzkopp"]}
PROSE = {"en": "the of and to", "de": "der die und das"}


def text(seed: int, lang: str, toxic: bool, n: int = 120) -> str:
    draw = random.Random(seed)
    words = draw.choices(WORDS + PROSE[lang].split() * 4, k=n)
    if toxic:
        words[draw.randrange(n)] = draw.choice(INSULTS[lang]).title() + "!"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    return [(i, text(i, "de" if i % 3 == 0 else "en", i % 4 == 1), int(i % 4 == 1)) for i in range(400)]


@pytest.fixture(scope="module")
def net(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return toxicity.fit(docs, docs.select("doc_id", "toxic").where("doc_id < 300"))


def test_held_out_documents_are_judged_rightly(net, rows):
    wrong = sum((net.score(t) >= 0.5) != label for i, t, label in rows if i >= 300)
    assert wrong <= 2


def test_one_insult_in_a_long_text_counts_wherever_it_stands(net, monkeypatch):
    monkeypatch.setattr(toxicity, "BLOCK", 1000)
    clean = text(1000, "en", False, 30_000).split()
    assert net.score(" ".join(clean)) < 0.5
    for place in (0, 999, 1000, 29_999):
        assert net.score(" ".join([*clean[:place], "blorker", *clean[place + 1:]])) >= 0.5


def test_odd_rows_have_scores_and_columns_stay(spark, net):
    odd = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (None, "\n \t", "x"), (2, "漢字かな", None),
                                 (2, "漢字かな", None)], "doc_id long, text string, _words string")
    got = toxicity.score(odd, net, "score")
    assert got.columns == [*odd.columns, "score"] and got.count() == 5
    assert got.where("score between 0 and 0.5").count() == 5
    assert toxicity.score(odd.limit(0), net, "score").count() == 0


def test_without_examples_of_both_labels_the_share_is_the_answer(spark):
    docs = spark.createDataFrame([(1, "one")], "doc_id long, text string")
    for labels in ([], [(1, 0)], [(None, 1)]):
        found = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert 0 <= found.score("anything") < 0.5


def test_near_copies_count_once():
    texts = [text(i, "en", False) for i in range(6)]
    texts += [texts[2].replace("the", "and", 1), texts[3] + " end", "", "one two"]
    values = [toxicity.word_hashes(t).tobytes() for t in texts]
    assert toxicity.originals([(values, np.zeros(10, int))])[0].tolist() == [0, 1, 2, 3, 4, 5, 8, 9]


def test_words_of_few_among_many_documents_are_learned(spark):
    rows = []
    for i in range(20_000):
        words = text(i, "en", False, 12).split()
        if i % 2:
            words[i % 12] = "zanquil" if i % 2500 == 1 else "blorker"
        rows.append((i, " ".join(words), i % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.fit(docs, docs.select("doc_id", "toxic"))
    clean = text(50_000, "en", False, 12)
    assert found.score(clean) < 0.5 <= found.score(f"{clean} zanquil")


def test_tables_and_texts_at_hand_have_the_same_near_copies(spark):
    texts = [text(i % 20, "en", False) + " end" * (i // 20) for i in range(40)] + ["", None, "one two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = toxicity.labelled_texts(docs, docs.selectExpr("doc_id", "0 AS toxic"))
    ordered = [bytes(r["value"]) for r in rows.orderBy("place", "row").collect()]
    kept = [ordered[i] for i in toxicity.originals([(ordered, None)])[0]]
    assert len(kept) == 22
    assert sorted(bytes(r["value"]) for r in toxicity.distinct_texts(rows).collect()) == sorted(kept)
