"""Personal data in documents: fixed forms, and identifiers found by their context.

E-mail addresses, IP addresses, card numbers and phone numbers have forms of their own.
They are the seeds of a search for identifiers without one, such as customer numbers or keys.
The words around a seed are patterns.  A pattern is trusted as far as the identifiers that it
surrounds are, and an identifier as far as its best pattern is; both are scored in turns.
Short numbers and codes have other uses too, so all their mentions count, not the best alone.
Trusted identifiers that no fixed form covers are reported as kind ``id``.

Everything runs on built-in DataFrame functions.  Offsets count characters, ends exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.llm.tables import read, stored, unused

LOCAL = "[A-Za-z0-9._%+-]"
#: Forms by kind, in the order that spans at one place are listed.  Possessive quantifiers
#: and the checks before a match keep long runs of characters linear.
FORMS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*FORMS, "id")
#: A part of an IP address, up to 255.
PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: A token that may be an identifier: it has a digit.
TOKEN = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
TRUST, TURNS = 0.6, 3
#: Array elements handled at once, and more characters than a text can have.
BLOCK, FAR = 256, 2 ** 31 - 1
PLACES = "array<struct<start:int,end:int,value:string,left:string,right:string>>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, in however many places it stands."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each of an array's numbers the combination of all before it, 0 for the first.

    An array grows by copying, so blocks of ``BLOCK`` numbers are done by themselves first.
    """
    start = F.struct(F.lit(0).alias("last"), F.array().cast("array<int>").alias("before"))

    def step(done: Column, x: Column) -> Column:
        return F.struct(combine(done["last"], x).alias("last"),
                        F.concat(done["before"], F.array(done["last"])).alias("before"))

    def join(blocks: Column) -> Column:
        ahead = F.aggregate(blocks, start, lambda done, block: step(done, block["last"]), lambda x: x["before"])
        return F.flatten(F.zip_with(blocks, ahead, lambda block, a: F.transform(
            block["before"], lambda x: combine(a, x))))

    return bound(F.transform(blocked(values), lambda block: F.aggregate(block, start, step)), join)


def blocked(values: Column) -> Column:
    """An array in blocks of up to ``BLOCK`` elements."""
    return bound(values, lambda v: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(v) - 1, F.lit(0)), F.lit(BLOCK)),
        lambda at: F.slice(v, at + 1, BLOCK)))


def places(text: Column, matches: Column, form: str) -> Column:
    """Where the ``matches`` of a form stand, and the words around them.

    An array of structs ``start``, ``end``, ``value``, ``left`` and ``right``.  Signs that
    touch a match, such as brackets, are not the words around it.
    """
    def place(x: Column) -> Column:
        first = x["at"] + F.length(x["before"])
        left = F.rtrim(F.regexp_replace(F.right(x["before"], F.lit(80)), r"(?<!\S)\S++$", ""))
        right = F.ltrim(F.regexp_replace(F.left(x["after"], F.lit(80)), r"^\S++", ""))
        return F.struct(
            first.alias("start"), (first + F.length(x["value"])).alias("end"), x["value"].alias("value"),
            F.element_at(F.split(left, r"\s"), -1).alias("left"),
            F.element_at(F.split(right, r"\s"), 1).alias("right"))

    def found(x: Column) -> Column:
        before, values = F.slice(x["parts"], 1, F.size(x["values"])), x["values"]
        at = running(F.zip_with(before, values, lambda b, v: F.length(b) + F.length(v)), lambda a, b: a + b)
        return F.transform(F.arrays_zip(before.alias("before"), values.alias("value"), at.alias("at"), F.slice(
            x["parts"], 2, F.size(values)).alias("after")), place)

    both = F.struct(F.split(text, form).alias("parts"), matches.alias("values"))
    return F.when(F.size(matches) > 0, bound(both, found)).otherwise(F.array().cast(PLACES))


def apart(tokens: Column, spans: Column) -> Column:
    """The ``tokens`` that overlap none of the ``spans``; both are structs with ``start`` and ``end``."""
    edges = F.sort_array(F.concat(
        F.transform(spans, lambda x: F.struct(x["start"].alias("start"), F.lit(0).alias("token"), x["end"].alias("end"))),
        F.transform(tokens, lambda x, i: F.struct(x["start"].alias("start"), (i + 1).alias("token"), x["end"].alias("end")))))

    def free(x: Column) -> Column:
        reach = running(F.transform(x, lambda e: F.when(e["token"] == 0, e["end"]).otherwise(0)), F.greatest)
        # Counted from the far end, the next span's start is a largest number too.
        ahead = F.reverse(running(F.transform(F.reverse(x), lambda e: F.when(
            e["token"] == 0, FAR - e["start"]).otherwise(0)), F.greatest))
        return F.transform(F.filter(F.arrays_zip(x.alias("edge"), reach.alias("reach"), ahead.alias("ahead")), lambda e: (
            e["edge"]["token"] > 0) & (e["reach"] <= e["edge"]["start"]) & (FAR - e["ahead"] >= e["edge"]["end"])),
            lambda e: F.get(tokens, e["edge"]["token"] - 1))

    return F.when((F.size(tokens) == 0) | (F.size(spans) == 0), tokens).otherwise(bound(edges, free))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether a number's digits pass the Luhn check."""
    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda x: x.cast("int"))
    doubled = F.transform(digits, lambda x, i: F.when(i % 2 == 0, x).when(x > 4, 2 * x - 9)
                          .otherwise(2 * x))
    return F.aggregate(doubled, F.lit(0), lambda a, x: a + x) % 10 == 0


VALID = {
    "email": lambda x: F.lit(True),
    "ip": lambda x: x.rlike(rf"^{PART}(?:\.{PART}){{3}}$"),
    "card": lambda x: F.length(_digits(x)).between(14, 19) & _luhn(x),
    "phone": lambda x: F.length(_digits(x)).between(10, 15),
}


def forms_and_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a column of valid spans for each fixed form, and ``_tokens``, all with their contexts."""
    whole = F.coalesce(F.col(text), F.lit(""))
    # A form without its sign, or without a digit, is not searched for.
    needs = {"email": whole.contains("@"), "phone": whole.contains("+")}
    none = F.array().cast("array<string>")
    has_digit = F.regexp_instr(whole, F.lit("[0-9]")) > 0

    def all_of(form: str, needed: Column) -> Column:
        return F.when(needed, F.regexp_extract_all(whole, F.lit(form), F.lit(0))).otherwise(none)

    found = docs.withColumns({f"_{kind}": all_of(form, needs.get(kind, has_digit))
                              for kind, form in FORMS.items()} | {"_tokens": all_of(TOKEN, has_digit)})
    return found.withColumns(
        {f"_{kind}": F.filter(places(whole, F.col(f"_{kind}"), form),
                              lambda x: VALID[kind](x["value"]))
         for kind, form in FORMS.items()}
        | {"_tokens": places(whole, F.col("_tokens"), TOKEN)})


def trusted_tokens(tokens: DataFrame) -> DataFrame:
    """Values of identifiers whose contexts resemble those of the seeds.

    ``tokens`` has ``value``, ``left``, ``right``, ``seed`` and ``long``.  A pattern's trust is the mean of
    its identifiers', with one doubtful one added, so that rare patterns count little.  A value
    that is not long is trusted as its mentions are on average, by the better side.
    """
    sides = F.explode(F.array(F.concat(F.lit("before "), "left"), F.concat(F.lit("after "), "right")))
    # The edge of a text is no pattern.
    graph = stored(tokens.select("value", "seed", "long", sides.alias("pattern")).where(
        "pattern not in ('before ', 'after ')").groupBy(
        "value", "pattern").agg(F.count("*").alias("times"), F.max("seed").alias("seed"), F.max("long").alias("long")),
        "personal_data")
    trust = stored(graph.groupBy("value").agg(F.max("seed").cast("double").alias("trust")),
                   "personal_data")

    def mean(side: str) -> Column:
        times = F.when(F.col("pattern").startswith(side), F.col("times"))
        return F.coalesce(F.sum(F.col("of_pattern") * times) / F.sum(times), F.lit(0.0))

    for _ in range(TURNS):
        patterns = stored(graph.join(trust, "value").groupBy("pattern").agg(
            (F.sum(F.col("trust") * F.col("times")) / (F.sum("times") + 1)).alias("of_pattern")),
            "personal_data")
        trust = stored(graph.join(patterns, "pattern").groupBy("value").agg(F.greatest(
            F.max("seed").cast("double"), F.when(F.max("long"), F.max("of_pattern")).otherwise(
                F.greatest(mean("before "), mean("after ")))).alias("trust")),
            "personal_data")
    return trust.where(F.col("trust") >= TRUST).select("value")


def find(docs: DataFrame, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Add ``spans`` to every row: structs of ``start``, ``kind`` (a number) and ``end``.

    Null and empty texts have none.  The text column goes unless it is to be kept.  Only
    rows with a token that may be an identifier wait for the search across documents.
    """
    others = [c for c in docs.columns if (c != text or keep_text) and c.lower() != "spans"]
    row = unused(docs, "_row")
    found = forms_and_tokens(docs, text).select(
        *others, F.monotonically_increasing_id().alias(row), "_tokens",
        F.concat(*(f"_{kind}" for kind in FORMS)).alias("_seeds"),
        F.concat(*(F.transform(f"_{kind}", lambda x: F.struct(
            x["start"].alias("start"), F.lit(k).alias("kind"), x["end"].alias("end")))
            for k, kind in enumerate(FORMS))).alias("_base"))

    def is_long(token: Column) -> Column:
        numbers = F.length(F.regexp_replace(token["value"], "[^0-9]", ""))
        return (numbers >= 5) | (F.length(F.regexp_replace(token["value"], r"[^\p{L}0-9]", "")) >= 12)

    # Row numbers are written with the rows, so that they stay the same afterwards.
    found = stored(found.withColumn("_tokens", F.concat(
        F.transform("_seeds", lambda t: F.struct(
            t.alias("token"), F.lit(True).alias("seed"), F.lit(True).alias("long"))),
        F.transform(apart(F.col("_tokens"), F.col("_base")), lambda t: F.struct(
            t.alias("token"), F.lit(False).alias("seed"), is_long(t).alias("long"))))
        ).drop("_seeds").withColumn("_open", F.exists("_tokens", lambda t: ~t["seed"])), "personal_data")
    tokens = stored(found.where(F.size("_tokens") > 0).select(row, F.explode("_tokens").alias("_x"))
                    .select(row, "_x.token.*", "_x.seed", "_x.long"), "personal_data")
    new = stored(tokens.where("not seed").join(trusted_tokens(tokens), "value").groupBy(row).agg(
        F.collect_list(F.struct("start", F.lit(len(FORMS)).alias("kind"), "end")).alias("_new")),
        "personal_data")
    spans = F.sort_array(F.concat("_base", F.coalesce("_new", F.array().cast(
        "array<struct<start:int,kind:int,end:int>>"))))
    return (found.where("_open").join(new, row, "left").select(*others, spans.alias("spans"))
            .union(found.where("not _open").select(*others, F.sort_array("_base").alias("spans"))))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, KINDS)), x["kind"] + 1), x["start"], x["end"])), ",")


def redacted(docs: DataFrame, text: str = "text") -> DataFrame:
    """Put ``<KIND>`` in place of personal data; columns and rows stay as they are.

    Spans that overlap are replaced as one, by the kind of the first.
    """
    whole = F.col("_text")
    names = [f"_{i}" for i in range(len(docs.columns))]  # no name of theirs can clash
    plain = docs.select(*(F.col(f"`{c}`").alias(n) for c, n in zip(docs.columns, names)))
    own = names[docs.columns.index(text)]
    found = find(plain.withColumnRenamed(own, "_text"), "_text", keep_text=True)
    marks = F.array(*(F.lit(f"<{kind.upper()}>") for kind in KINDS))
    ends = F.transform("spans", lambda x: x["end"])
    # What is replaced, each with the end of the one before.
    gone = F.filter(F.arrays_zip(F.col("spans").alias("span"), running(ends, F.greatest).alias("after")),
                    lambda x: x["span"]["start"] >= x["after"])

    def block(x: Column) -> Column:
        """A block of spans with the stretch of text before the last one's start."""
        first = x[0]["after"]
        last = F.element_at(x, -1)["span"]["start"]
        return F.struct(x.alias("spans"), first.alias("at"), F.substring(whole, first + 1, last - first).alias("text"))

    def clean_block(x: Column) -> Column:
        return F.array_join(F.transform(x["spans"], lambda s: F.concat(
            F.substring(x["text"], s["after"] - x["at"] + 1, s["span"]["start"] - s["after"]),
            F.element_at(marks, s["span"]["kind"] + 1))), "")

    clean = F.concat(F.array_join(F.transform(F.transform(blocked(F.col("_gone")), block), clean_block), ""),
                     F.substring(whole, F.array_max(ends) + 1, F.length(whole)))
    found = found.withColumn("_gone", gone)
    result = found.withColumn(own, F.when(F.size("spans") > 0, clean).otherwise(whole))
    return result.select(*(F.col(n).alias(c) for c, n in zip(docs.columns, names)))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the fixed forms, and all spans."""
    found = find(read(spark, data_dir, "documents").select("doc_id", "text"))

    def of_kind(k: int) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == k)).cast("long")

    base = F.filter("spans", lambda x: x["kind"] < len(FORMS))
    return found.select("doc_id", *(of_kind(k).alias(f"n_{kind}") for k, kind in enumerate(FORMS)),
                        F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
