"""Quality rules: a table of thresholds, evaluated by one Spark projection.

Every rule bounds a measure of the text: its length, its symbols, its stop words or its
lines.  Measures are built-in column expressions, so the rules run inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.llm.languages import FREQUENT_WORDS
from relata.llm.tables import read

#: Frequent words of every language whose prose the rules know.
STOP_WORDS = sorted({word for words in FREQUENT_WORDS.values() for word in words.split()})

#: Measure, least and most allowed value (None: unbounded), and what a breach means.
RULES = (
    ("n_words", 50, None, "too short to judge"),
    ("repeated_share", None, 0.5, "mostly repeated phrases"),
    ("word_length", 2.0, 15.0, "not written in words"),
    ("symbols_per_word", None, 0.3, "symbol noise"),
    ("marks_per_word", None, 0.7, "shouting"),
    ("stop_share", 0.03, None, "no running prose"),
    ("dup_line_share", None, 0.5, "mostly repeated lines"),
)
#: Rules that alone decide ``base_failed``.
BASE = ("n_words", "repeated_share")
WORD = r"[^\x20\x09-\x0D]+"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_marks", "n_stop_words", "n_lines", "n_dup_lines",
            "n_repeat_words", "repeated_share", "word_length", "symbols_per_word", "marks_per_word",
            "stop_share", "dup_line_share")


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of each text that the rules bound, in steps that build on each other.

    Counts are whole numbers; shares relate them to the words or lines and are 0 for a
    text without words.  A phrase is three words in a row; phrases are compared by 64-bit hash.
    """
    ws = F.col("_words")

    def phrase(i: Column) -> Column:
        return F.xxhash64(ws[i], ws[i + 1], ws[i + 2])

    def placed(x: Column, i: Column) -> Column:
        return F.struct(x.alias("hash"), i.alias("at"))

    def repeated(x: Column, i: Column) -> Column:
        all_, hash_ = F.col("_phrases"), x["hash"]
        return ((i > 0) & (F.get(all_, i - 1)["hash"] == hash_)
                | F.coalesce(F.get(all_, i + 1)["hash"] == hash_, F.lit(False)))

    def fresh_words(x: Column, i: Column) -> Column:
        return F.least(F.lit(3), F.coalesce(F.get(F.col("_repeats"), i + 1) - x, F.lit(3)))

    n, lines = F.size("_words"), F.col("_lines")
    per_word = F.greatest(n, F.lit(1))
    others = [c for c in docs.columns if c.lower() not in MEASURES]
    # Measures leave through a generator: a later filter on them then stays above it, instead
    # of being rewritten in terms of the text and evaluated word by word.
    return (docs
            .withColumn("_text", F.coalesce(F.col(text), F.lit("")))
            .withColumns({"_words": F.regexp_extract_all("_text", F.lit(WORD), F.lit(0)),
                          "_lines": F.filter(F.split("_text", "\n"), lambda x: x.rlike(WORD))})
            .withColumn("_hashes", F.when(n >= 3, F.transform(F.sequence(F.lit(0), n - 3), phrase)))
            # Only texts with a phrase that comes twice need the phrases in order.
            .withColumn("_phrases", F.when(
                F.size(F.array_distinct("_hashes")) < F.size("_hashes"),
                F.sort_array(F.transform("_hashes", placed))))
            .withColumn("_repeats", F.sort_array(F.transform(
                F.filter("_phrases", repeated), lambda x: x["at"])))
            .withColumns({
                "n_words": n.cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.length(F.regexp_replace("_text", r"[^#*$%&|<>]+", "")).cast("long"),
                "n_marks": F.length(F.regexp_replace("_text", r"[^!?]+", "")).cast("long"),
                "n_stop_words": F.size(F.filter("_words", lambda w: w.isin(STOP_WORDS))),
                "n_lines": F.size(lines),
                "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
                "n_repeat_words": F.coalesce(F.aggregate(
                    F.transform("_repeats", fresh_words), F.lit(0), lambda a, x: a + x),
                    F.lit(0)).cast("long")})
            .withColumns({
                "repeated_share": F.col("n_repeat_words") / per_word,
                "word_length": F.col("word_chars") / per_word,
                "symbols_per_word": F.col("n_symbols") / per_word,
                "marks_per_word": F.col("n_marks") / per_word,
                "stop_share": F.col("n_stop_words") / per_word,
                "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))})
            .select(*others, F.inline(F.array(F.struct(*MEASURES)))))


def broken(rule: tuple) -> Column:
    """Whether a row breaks a rule."""
    measure, least, most, _ = rule
    below = F.lit(False) if least is None else F.col(measure) < least
    above = F.lit(False) if most is None else F.col(measure) > most
    return below | above


def judge(docs: DataFrame, text: str = "text", rules: tuple = RULES) -> DataFrame:
    """Measures and verdict of every document: ``base_failed``, ``kept`` and ``reasons``.

    Null texts count as empty ones and fail for being short.  Columns of ``docs`` that are
    named like a measure give way to it.
    """
    failed = [F.when(broken(r), F.lit(r[3])) for r in rules]
    base = F.lit(False)
    for rule in rules:
        if rule[0] in BASE:
            base = base | broken(rule)
    return (measures(docs, text).withColumn("reasons", F.array_compact(F.array(*failed)))
            .withColumns({"base_failed": base, "kept": F.size("reasons") == 0}))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures and whether the quality rules keep it."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                              "n_repeat_words", "base_failed", "kept", "stop_share",
                              "marks_per_word", "symbols_per_word", "word_length", "reasons")
