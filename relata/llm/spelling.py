"""Spelling variants: words that differ from a much more frequent one by one letter.

Words are compared through their letters, whatever their order.  A word's letters are a set
of pairs of a letter and its number in the word, so one letter inserted, deleted or replaced
changes at most two elements.  The alphabet is cut into six groups.  Two such sets agree in
at least four groups, so they share one of the 15 signatures that each set has: its letters
in four groups.  Sets that share a signature are joined, and their words are compared.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.llm.tables import slices, stored

LETTERS = "A-Za-zÀ-ÿ"
ALPHABET = [chr(c) for c in (*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100))]
#: Groups of the alphabet, and how many of them one changed letter can touch.
GROUPS, TOUCHED = 6, 2
#: Different words that a task counts before it hands them on.
WORDS_AT_ONCE = 1 << 18


def word_counts(docs: DataFrame, text: str = "text", letters: int = 6, least: int = 5) -> DataFrame:
    """How often each word of at least ``letters`` letters occurs (``word``, ``n``), if ``least`` times.

    Words are runs of Latin letters in whole texts; only A to Z are lower-cased.  Null texts have none.
    """
    word, gap = re.compile(f"[{LETTERS}]{{{letters},}}"), re.compile(f"[^{LETTERS}]")

    def count(batches):
        seen = Counter()
        for batch in batches:
            for value in batch.column(0):
                for part in slices((value.as_py() or b"").lower().decode("utf-8", "replace"), gap):
                    seen.update(word.findall(part))
                if len(seen) > WORDS_AT_ONCE:
                    yield pa.RecordBatch.from_pydict({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(seen), pa.string()),
                                          "n": pa.array(list(seen.values()), pa.int64())})

    parts = docs.select(F.col(text).cast("binary")).mapInArrow(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one letter inserted, deleted or replaced: ``word``, ``near``."""
    spelled = stored(words.select("word", F.array_join(F.array_sort(F.split("word", "")), "").alias("letters")),
                     "spelling")
    groups = [F.regexp_replace("letters", f"[^{''.join(ALPHABET[g::GROUPS])}]", "") for g in range(GROUPS)]
    signatures = stored(spelled.select("letters").distinct().select("letters", F.explode(F.array(*(
        F.xxhash64(F.lit(k), *(groups[g] for g in kept))
        for k, kept in enumerate(combinations(range(GROUPS), GROUPS - TOUCHED))))).alias("signature")), "spelling")
    a, b = signatures, signatures.withColumnRenamed("letters", "others")
    # In order, letters that differ in one place are at most two edits apart.
    close = stored(a.join(b, "signature").where("letters < others and levenshtein(letters, others, 2) > 0")
                   .select("letters", "others").distinct(), "spelling")
    near = stored(close.join(spelled, "letters").select("word", F.col("others").alias("letters"))
                  .join(spelled.withColumnRenamed("word", "near"), "letters")
                  .where("levenshtein(word, near, 1) = 1").select("word", "near"), "spelling")
    return near.union(near.select("near", "word"))


def variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Group spelling variants of counted ``words`` (``word``, ``n``; each word once).

    A word's ``form`` is its most frequent near word, ties to the first in code-point order,
    if that is at least ``times`` as frequent; ``form_n`` is its frequency.  ``root`` is where
    forms of forms end, the word itself if it has none.  ``n_near`` counts near words.
    """
    words = stored(words.select("word", "n"), "spelling")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"),
                                    F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    found = stored(words.join(best, "word", "left").withColumn("_n", -F.col("best.rank"))
                   .withColumn("_variant", F.coalesce(F.col("_n") >= times * F.col("n"), F.lit(False)))
                   .select("word", F.when(F.col("_variant"), F.col("best.near")).alias("form"), "n",
                           F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                           F.when(F.col("_variant"), F.col("_n")).alias("form_n")), "spelling")
    # Each turn doubles the steps taken.  Frequencies rise by ``times`` a step, so there are few.
    links = stored(found.where("form is not null").select("word", F.col("form").alias("root")), "spelling")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = links.join(further, "root", "left")
        links = stored(moved.select("word", F.coalesce("next", "root").alias("root"),
                                    F.col("next").isNotNull().alias("moved")), "spelling")
        if links.where("moved").isEmpty():
            break
        links = links.drop("moved")
    return found.join(links.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """The words of documents, grouped by spelling; see :func:`word_counts` and :func:`variants`."""
    return variants(word_counts(docs, text))
