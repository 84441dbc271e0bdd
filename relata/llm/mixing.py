"""Mixing sources to target weights by balanced sampling with the cube method.

A source's target, as a multiple of its size, says how often each of its documents is taken:
a whole number of times, and once more with a probability.  The cube method decides those
probabilities without losing the totals.  It takes three undecided documents at a time and
moves their probabilities along the one direction that changes neither the expected number
of documents nor the expected number of words, until one of them becomes 0 or 1.  Only the
last two are left to a draw.

A source's documents are dealt to blocks, which are decided in parallel.  In each block the
longer half goes first.  What its draw adds or takes in words is made up for by the chances
of the shorter half, so that the last draw is about two short documents.
"""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relata.llm.tables import read, stored, unused

MOST_REPEATS = 3
BLOCK = 4096


def word_count(text: str) -> Column:
    """The words of a text column, parted by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def rotating_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give sources the ``weights`` in turn, in the order of their code points, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double"))


def targets(sources: DataFrame, most: float = MOST_REPEATS) -> DataFrame:
    """Share the sum of all sizes by ``weight``, with at most ``most`` times a source's size.

    What a capped source cannot take is shared again among the others.  ``sources`` has
    ``source_size`` and ``weight``; ``target`` is added.
    """
    most_of = F.col("source_size") * F.lit(float(most))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    share = before = 0.0
    while True:
        full = most_of <= F.lit(share) * F.col("weight")
        capped, weight = sources.agg(F.sum(F.when(full, most_of)),
                                     F.sum(F.when(~full, F.col("weight")))).first()
        if not weight:
            return sources.withColumn("target", most_of)
        share = max(share, (total - (capped or 0.0)) / weight)
        if share == before:
            return sources.withColumn("target", F.least(most_of, F.lit(share) * F.col("weight")))
        before = share


def flight(chances: list[float], sizes: list[int], draw: random.Random) -> list[float]:
    """Turn chances into 0 or 1, keeping their sum and their sum weighted by size.

    The last two undecided ones keep only the sum of chances, the last one neither.
    """
    p, pool = list(chances), []
    for unit in range(len(p)):
        if 0 < p[unit] < 1:
            pool.append(unit)
        if len(pool) == 3:
            a, b, c = (sizes[i] for i in pool)
            _move(p, pool, (c - b, a - c, b - a) if a != b or b != c else (1, -1, 0), draw)
    if len(pool) == 2:
        _move(p, pool, (1, -1), draw)
    for unit in pool:
        p[unit] = float(draw.random() < p[unit])
    return p


def decide(chances: list[float], sizes: list[int], draw: random.Random) -> list[float]:
    """Decide a block whose ``sizes`` fall: its longer half, then the rest to make up for it."""
    half = len(sizes) // 2
    long, short = flight(chances[:half], sizes[:half], draw), chances[half:]
    excess = sum((now - p) * size for now, p, size in zip(long, chances, sizes))
    room = sum(size for p, size in zip(short, sizes[half:]) if 0 < p < 1)
    if room:
        short = [min(1.0, max(0.0, p - excess / room)) if 0 < p < 1 else p for p in short]
    return long + flight(short, sizes[half:], draw)


def _move(p: list[float], pool: list[int], way: tuple, draw: random.Random) -> None:
    """Go one way or the other until a chance is 0 or 1; either way is fair on average."""
    ahead = min(((1 - p[i]) if w > 0 else p[i]) / abs(w) for i, w in zip(pool, way) if w)
    back = min((p[i] if w > 0 else (1 - p[i])) / abs(w) for i, w in zip(pool, way) if w)
    step = ahead if draw.random() * (ahead + back) < back else -back
    for i, w in zip(pool, way):
        p[i] += step * w
        if p[i] < 1e-9 or p[i] > 1 - 1e-9:
            p[i] = float(round(p[i]))
    pool[:] = [i for i in pool if 0 < p[i] < 1]


def sample(units: DataFrame, seed: int = 0) -> DataFrame:
    """Decide each unit's ``chance``: 0 or 1, with balanced totals in each source.

    ``units`` has ``source``, ``doc_id``, ``size`` and ``chance``; ids are unique in a source.
    The same units give the same result, however they are partitioned.
    """
    def work(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending"), ("_mixed", "ascending"),
                               ("doc_id", "ascending")])
        draw = random.Random(f"{seed} {table['source'][0]} {table['_block'][0]}")
        chances = decide(table["chance"].to_pylist(), table["size"].to_pylist(), draw)
        return table.set_column(table.column_names.index("chance"), "chance",
                                pa.array(chances, pa.float64()))

    counts = units.groupBy("source").agg(F.ceil(F.count("*") / BLOCK).alias("_blocks"))
    blocks = (units.join(counts.withColumnRenamed("source", "_of"),
                         F.col("source").eqNullSafe(F.col("_of"))).drop("_of")
              .withColumn("_mixed", F.xxhash64("doc_id", F.lit(seed)))
              .withColumn("_block", F.pmod("_mixed", "_blocks")).drop("_blocks"))
    schema = ", ".join(f"`{c}` {kind}" for c, kind in blocks.dtypes)
    return blocks.groupBy("source", "_block").applyInArrow(work, schema).drop("_mixed", "_block")


def mix(docs: DataFrame, text: str = "text", seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Decide how often the mix takes each document.

    Returns a row per input row with ``doc_id``, ``source``, ``size``, ``source_size``,
    ``target`` and ``copies``, and the same decisions once for each (``source``, ``doc_id``).
    Rows that share both are one unit, taken equally often.  Null sources are one source
    and null texts have size 0.  A source without words has target 0 and is left out.
    """
    rows = stored(docs.select("doc_id", "source", word_count(text).alias("size")), "mixing")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    shares = stored(targets(stored(rotating_weights(sources), "mixing")), "mixing").select(
        F.col("source").alias("_source"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"),
                                                 F.lit(float(MOST_REPEATS))))
        .otherwise(0.0).alias("repeats"))
    units = (rows.groupBy("source", "doc_id").agg(F.sum("size").alias("size"))
             .join(shares, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
             .withColumn("chance", F.col("repeats") - F.floor("repeats")))
    decided = stored(sample(units, seed).select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), "source_size", "target",
        (F.floor("repeats") + F.col("chance")).cast("int").alias("copies")), "mixing")
    return rows.join(decided, F.col("doc_id").eqNullSafe(F.col("_id"))
                     & F.col("source").eqNullSafe(F.col("_source"))).drop("_id", "_source"), decided


def mixed(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns of ``docs``."""
    copies = unused(docs, "copies")
    decided = mix(docs)[1].select("_id", F.col("_source"), F.col("copies").alias(copies))
    # Merged at every size: the decisions grow with the documents.
    taken = docs.join(decided.where(F.col(copies) > 0).hint("merge"),
                      docs["doc_id"].eqNullSafe(F.col("_id"))
                      & docs["source"].eqNullSafe(F.col("_source")))
    return taken.withColumn(copies, F.explode(F.sequence(F.lit(1), copies))).select(*docs.columns)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's target."""
    decided, _ = mix(read(spark, data_dir, "documents"))
    return decided.select("doc_id", "size", "source_size", "target",
                          (F.col("copies") * F.col("size")).alias("taken"), "source")
