"""How filters interact: what each removes in every order of applying them.

A document's failures are a mask with one bit per filter.  Each mask has one big integer with
a 64-bit field for every step of every order: 1 where that step removes such a document.
Summing these integers over a part of the corpus gives all steps' counts at once.  A field
can't run over into the next one, as no table has 2**64 rows.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import permutations

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.llm.tables import read, stored, with_python

FIELD = 64
#: Parts whose sums a task holds at once, and groups of tasks whose sums are added first.
PARTS, GROUPS = 500, 256
#: Sums that are kept apart: of all documents, of good ones and of toxic ones.
SUMS = ("all", "good", "toxic")
FILTERS = "ABCDE"


def steps(filters: str) -> list[tuple[str, int]]:
    """Every step of every order: the order and the step's number from 0."""
    return [("".join(order), k) for order in permutations(filters) for k in range(len(filters))]


def packed_outcomes(filters: str) -> list[int]:
    """For each mask of failures the integer of its outcomes.

    The fields of the steps are followed by one that counts documents, and two for each
    filter: whether the document fails it, and whether it fails no other.
    """
    packed = []
    for mask in range(1 << len(filters)):
        fails = [f for i, f in enumerate(filters) if mask >> i & 1]
        fields = [order[k] in fails and not set(order[:k]) & set(fails) for order, k in steps(filters)]
        fields += [True, *(f in fails for f in filters), *(fails == [f] for f in filters)]
        packed.append(sum(1 << FIELD * i for i, field in enumerate(fields) if field))
    return packed


def audit(marked: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Count what every filter does at each step of every order, for each part.

    ``marked`` has ``part`` (text), ``mask`` (a bit for each filter that the row fails, the
    first filter's lowest), ``good`` and ``toxic``.  Of an empty table nothing is returned.
    """
    fields = len(steps(filters)) + 1 + 2 * len(filters)
    size = (fields * FIELD + 7) // 8
    schema = "part string, task int, " + ", ".join(f"`{s}` binary" for s in SUMS)

    def table(sums: dict, task: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(
            {"part": pa.array(list(sums), pa.string()), "task": pa.array([task] * len(sums), pa.int32())}
            | {s: pa.array([v[i].to_bytes(size, "little") for v in sums.values()], pa.binary())
               for i, s in enumerate(SUMS)})

    def add(batches):
        outcomes, sums = packed_outcomes(filters), defaultdict(lambda: [0, 0, 0])
        task = TaskContext.get().partitionId() % GROUPS
        for batch in batches:
            for part, mask, good, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                total, value = sums[part], outcomes[mask]
                total[0] += value
                if good:
                    total[1] += value
                if toxic:
                    total[2] += value
                if len(sums) > PARTS:
                    yield table(sums, task)
                    sums.clear()
        yield table(sums, task)

    def total(rows: pa.Table) -> list[int]:
        return [sum(int.from_bytes(v.as_py(), "little") for v in rows[s]) for s in SUMS]

    def merge(rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches([table({rows["part"][0].as_py(): total(rows)}, 0)])

    def unpack(rows: pa.Table) -> pa.Table:
        mask, at = (1 << FIELD) - 1, len(steps(filters))
        counts, good, toxic = ([value >> FIELD * i & mask for i in range(fields)] for value in total(rows))
        fails = dict(zip(filters, counts[at + 1:]))
        alone = dict(zip(filters, counts[at + 1 + len(filters):]))
        worth = defaultdict(int)
        for (order, k), n in zip(steps(filters), counts):
            worth[order[k]] += n
        result, kept = [], 0
        for i, (order, k) in enumerate(steps(filters)):
            kept = (kept if k else counts[at]) - counts[i]
            f = order[k]
            result.append((rows["part"][0].as_py(), order, k + 1, kept, counts[i], fails[f] - counts[i],
                           alone[f], good[i], toxic[i], worth[f]))
        return pa.table(dict(zip(COLUMNS, zip(*result))), pa.schema(
            [(c, pa.string() if c in COLUMNS[:2] else pa.int32() if c == "step" else pa.int64()) for c in COLUMNS]))

    sums = marked.select("part", "mask", "good", "toxic").mapInArrow(add, schema)
    sums = sums.groupBy("part", "task").applyInArrow(merge, schema)
    return sums.groupBy("part").applyInArrow(unpack, "part string, filter_order string, step int, "
                                             + ", ".join(f"{c} long" for c in COLUMNS[3:]))


COLUMNS = ("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
           "toxic_lost", "shapley")

_CAPITALS = bytes(range(65, 91))
_LATER_BYTES = bytes(range(0x80, 0xC0))  # of characters that take several bytes
_SYMBOLS = b"#$%&*|"


def failures(text: bytes) -> int:
    """The mask of the filters on a text alone.

    A: under 100 words.  B: under 80 % different words.  C: over 10 % capitals.  D: symbols.
    """
    words = text.split()
    characters = len(text.translate(None, _LATER_BYTES))
    fails = (len(words) < 100, 100 * len(set(words)) < 80 * len(words),
             100 * (len(text) - len(text.translate(None, _CAPITALS))) > 10 * characters,
             len(text.translate(None, _SYMBOLS)) < len(text))
    return sum(fail << i for i, fail in enumerate(fails))


def marked_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Each document's part (its ``lang``, null: empty), failures and labels.

    Filter E removes a document whose text a smaller ``doc_id`` has too.  A null text is an
    empty one, and a null id is neither smaller nor larger than another.
    """
    def start():
        return lambda texts: [[failures(t) for t in texts]]

    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"),
                       F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))
    rows = stored(with_python(rows, "text", "mask int", start), "filter_audit")
    # Written first, so that Spark can split a text that very many rows share.
    first = stored(rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("rows"))
                   .where("rows > 1").select("digest", "first"), "filter_audit")
    known = stored(labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.expr("quality <=> 1")).alias("good"),
        F.max(F.expr("toxic <=> 1")).alias("toxic")), "filter_audit")
    copy = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)).cast("int")
    return rows.join(first, "digest", "left").join(known, "doc_id", "left").select(
        "part", (F.col("mask") + 16 * copy).alias("mask"), "good", "toxic")


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from the documents of each language, in all 120 orders."""
    return audit(marked_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "labels")))
