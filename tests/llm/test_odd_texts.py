"""Corpus operators on texts that are long or odd in form, against plain versions.

All texts, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import time
import zlib

import numpy as np
import pytest

from relata.llm import main_text, neighbours, packing, personal_data, quality_model


def article(html: str) -> str:
    page = main_text.Page(html)
    return page.text(page.best())


def test_any_markup_has_a_text():
    draw, parts = random.Random(1), ["<![foo[x]]>", "<![ x", "<!", "<![CDATA[", "]]>", "<div", " class='", ">", "<p>", "</p>",
                                     "<a href=", "&#0;", "&#x110000;", "<!--", "-->", "<?", "text ", "</", "<td>", "\0"]
    for _ in range(2000):
        article("".join(draw.choices(parts, k=draw.randint(1, 12))))
    assert article("<![if IE]><p>one</p><![endif]><p>two") == "one two"


def test_articles_in_forms_and_layout_classes_are_whole():
    body = "<h1>Title</h1><p>" + "Words of the article. " * 9 + "</p>"
    whole = "Title " + " ".join(["Words of the article."] * 9)
    for html in (f"<form id='aspnet'><nav>menu</nav><div>{body}</div></form>",
                 *(f"<div class='{c}'>{body}</div><div class='site-footer'>Imprint</div>"
                   for c in ("content has-sidebar", "category-social", "navy", "no-comments"))):
        assert article(f"<body>{html}<div class='post-comments'>" + "I say. " * 99 + "</div></body>") == whole, html


def test_deep_nesting_takes_no_longer_than_its_length():
    began = time.process_time()
    assert len(article("<div>word " * 8000).split()) == 8000
    assert time.process_time() - began < 3


def test_white_space_runs_are_encoded_like_the_library_does():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    own = packing.Encoder(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    draw, parts = random.Random(3), ["a", " ", "  ", "\n", "\t", "\x1c", "\x85", "　", "7", "!", "é", "<|endoftext|>", "'s"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 20))) for _ in range(3000)]
    texts += ["a" + c * 2_000_000 + "b" for c in " \t\n"]
    for text in texts:
        assert np.frombuffer(own.encode(text), np.uint32).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_pieces_tell_where_they_start_and_what_they_hold(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = ["one two  three " * n for n in (0, 1, 40, 300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for r in packing.pieces(docs, ranks, 64).collect():
        ids = packing.Encoder(ranks).encode(texts[r.doc_id]) + bytes(4)
        assert r.ids_crc32 == zlib.crc32(ids[4 * r.start:4 * (r.start + r.length)])


def test_long_documents_are_learned_as_a_whole():
    draw = random.Random(1)
    def text(i: int, bad: bool) -> bytes:
        words = [draw.choice("river stone cloud amber walks under seven doors".split()) for _ in range(1500)]
        if bad:  # one stretch away from the places that an even spread would look at
            at = draw.randrange(100, 1300)
            words[at:at + 90] = ["#$%&" * 2] * 90
        return " ".join(words).encode()
    texts, labels = [text(i, i % 2 == 0) for i in range(80)], np.arange(80) % 2
    net = quality_model.train([(texts[:50], labels[:50])], steps=100)
    assert sum((net.score(t) >= 0.5) != label for t, label in zip(texts[50:], labels[50:])) <= 1


def base_spans(text: str) -> list[tuple]:
    """Spans of fixed forms, found by plain expressions."""
    def luhn(d):
        return sum(x if i % 2 == 0 else 2 * x - 9 * (x > 4) for i, x in enumerate(map(int, reversed(d)))) % 10 == 0
    def digits(x):
        return re.sub("[^0-9]", "", x)
    forms = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) < 256 for p in x.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda x: 14 <= len(digits(x)) <= 19 and luhn(digits(x))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 10 <= len(digits(x)) <= 15)]
    return sorted((m.start(), k, m.end()) for k, (form, valid) in enumerate(forms)
                  for m in re.finditer(form, text) if valid(m[0]))


def test_fixed_forms_match_plain_expressions_and_redaction_keeps_the_rest(spark, monkeypatch):
    monkeypatch.setattr(personal_data, "BLOCK", 4)
    draw = random.Random(2)
    parts = ["a.b@c.de", "@", "x", " ", "1.2.3.4", "256.1.1.1", "4111 1111 1111 1111", "+1 (212) 555-0123", "é漢", "7", "-", ".", "+", "\n"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 60))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for r in personal_data.find(docs).collect():
        assert [tuple(x) for x in r.spans if x.kind < 4] == base_spans(texts[r.doc_id])
    spans = {r.doc_id: r.spans for r in personal_data.find(docs).collect()}
    for r in personal_data.redacted(docs).collect():
        clean, at = "", 0
        for x in spans[r.doc_id]:
            if x.start >= at:
                clean += texts[r.doc_id][at:x.start] + f"<{personal_data.KINDS[x.kind].upper()}>"
            at = max(at, x.end)
        assert r.text == clean + texts[r.doc_id][at:]


def test_no_vectors_have_no_neighbours(spark):
    from pyspark.sql import functions as F
    for rows in ([], [(1, None), (2, [0.0, 0.0])]):
        frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
        assert neighbours.nearest(frame, F.lit(True)).count() == 0


def test_crowded_shards_take_turns(spark, monkeypatch):
    from pyspark.sql import functions as F
    values = np.random.default_rng(2).normal(size=(400, 8)).astype(np.float32)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<float>")
    before = sorted(neighbours.nearest(frame, F.lit(True), 3).collect())
    monkeypatch.setattr(neighbours, "QUERIES", 50)
    assert sorted(neighbours.nearest(frame, F.lit(True), 3).collect()) == before
