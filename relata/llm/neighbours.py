"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each of a few hash tables projects vectors on random directions and cuts every projection
into slots of one width; the slots together name a bucket.  A neighbour's projections differ
from the query's by normally distributed amounts, which gives the chance of finding it in
any bucket near the query's own.  A query visits buckets in the order of that chance until
it has covered enough of it.  The vectors found are ranked by their exact distance.

The first few slots alone name a shard, which holds many buckets close to each other.  A query
goes to a shard once, with the list of buckets that it visits there, and gets one short list
of neighbours back.

All rows are indexed.  The slot width and the expected distance to a neighbour are fitted on
a bounded sample.  Where the data have no structure, as with random directions, a query has
to visit a large share of the buckets to find most of its neighbours.
"""

from __future__ import annotations

import heapq
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relata.llm.tables import read, stored

#: The normal distribution's error function, element by element.
erf = np.vectorize(math.erf, otypes=[float])
#: Rows of the sample that fits the index.
SAMPLE = 2000
#: Vectors that a bucket should hold.
BUCKET = 512
#: Vector components, and queries, that one task compares at once.
COMPONENTS, QUERIES = 1 << 20, 1 << 16


class Index(NamedTuple):
    """Hash tables: ``directions`` (tables, size, slots), ``offsets`` and ``keys``."""

    directions: np.ndarray
    offsets: np.ndarray
    keys: np.ndarray
    width: float
    reach: float  # the expected distance to a neighbour
    chance: float  # how much of a neighbour's chance to cover in each table
    coarse: int  # how many slots name a shard

    def slots(self, vectors: np.ndarray) -> np.ndarray:
        """Projections in slot widths: (tables, vectors, slots)."""
        return vectors @ self.directions / self.width + self.offsets[:, None]

    def names(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """The shard and the bucket that whole slots name, side by side in the last axis."""
        parts = slots.astype(np.int64) * keys
        return np.stack([parts[..., :self.coarse].sum(axis=-1), parts.sum(axis=-1)], axis=-1)

    def probes(self, places: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """The ``names`` to visit around one query's ``places`` in a table, likeliest first."""
        own, steps = np.floor(places), np.arange(-4, 5)
        edges = (own[:, None] + np.arange(-4, 6) - places[:, None]) * self.width / self.reach
        chances = np.diff(erf(edges / math.sqrt(2)), axis=1) / 2
        order = np.argsort(-chances, axis=1, kind="stable")
        chances = np.take_along_axis(chances, order, axis=1)
        ratios = (chances[:, 1:] / np.maximum(chances[:, :-1], 1e-300)).tolist()
        heap, found, covered = [(-float(chances[:, 0].prod()), 0, (0,) * len(keys))], [], 0.0
        while heap and covered < self.chance:
            chance, first, at = heapq.heappop(heap)
            found.append(at)
            covered -= chance
            for j in range(first, len(at)):  # each combination has one way to be reached
                if at[j] < 8:
                    heapq.heappush(heap, (chance * ratios[j][at[j]], j,
                                          (*at[:j], at[j] + 1, *at[j + 1:])))
        return self.names(own + steps[order[np.arange(len(keys)), np.array(found)]], keys)


def build(sample: np.ndarray, rows: int, tables: int = 3, recall: float = 0.95,
          seed: int = 0) -> Index:
    """Choose directions, width and reach for ``rows`` vectors from a sample of them."""
    draw, size = np.random.default_rng(seed), sample.shape[1]
    slots = max(1, round(np.log2(max(2, rows / BUCKET))))
    coarse = min(slots, max(0, round(np.log2(max(1, rows * size / COMPONENTS)))))
    directions = draw.normal(size=(tables, size, slots))
    some = sample[:500]
    squares = (some ** 2).sum(axis=1)[:, None] + (sample ** 2).sum(axis=1) - 2 * some @ sample.T
    squares[squares < 1e-9 * squares.max(initial=0)] = np.inf  # itself and its copies
    nearest = np.sqrt(squares.min(axis=1))
    nearest = nearest[np.isfinite(nearest)]
    spread = float((sample @ directions[0]).std()) or 1.0
    return Index(directions, draw.random((tables, slots)),
                 draw.integers(1, 1 << 40, (tables, slots)), 2 * spread,
                 float(np.quantile(nearest, 0.9)) if len(nearest) else spread,
                 1 - (1 - recall) ** (1 / tables), coarse)


def usable(vector: str) -> Column:
    """Whether a vector takes part: finite components only, and not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    """A column of vectors as rows of doubles."""
    flat = pa.concat_arrays([c.flatten() for c in getattr(column, "chunks", [column])])
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def nearest(vectors: DataFrame, queries: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest other rows of each row that ``queries`` picks.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, the Euclidean distance; ties go to the smaller id.  Rows with
    a null id, an unusable vector or another length than most take no part.  Of rows that
    share an id, the one with the smallest vector does.  A query for which the buckets hold
    fewer than ``k`` rows is compared with all rows.
    """
    rows = stored(vectors.where(F.col("vec_id").isNotNull() & usable("embedding"))
                  .groupBy("vec_id").agg(F.min("embedding").alias("vector")), "neighbours")
    size = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    if size is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == size)
    asked = rows.where(queries)
    # Of equal vectors only the first k + 1 can be among a query's k nearest.
    first = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    others = stored(rows.withColumn("_first", first).where(F.col("_first") <= k + 1)
                    .drop("_first"), "neighbours")
    sample = others.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).collect()
    index = build(np.array([r["vector"] for r in sample], np.float64).reshape(-1, size),
                  others.count())

    def hashed(probing: bool):
        def work(batches):
            for batch in batches:
                places = index.slots(_matrix(batch.column("vector"), size))
                if probing:
                    found = [(table, row, index.probes(place, index.keys[table]))
                             for table, rows in enumerate(places) for row, place in enumerate(rows)]
                    found = [(table, row, shard, names[names[:, 0] == shard, 1])
                             for table, row, names in found for shard in np.unique(names[:, 0])]
                else:
                    names = index.names(np.floor(places), index.keys[:, None])
                    found = [(table, row, shard, [bucket]) for table, rows in enumerate(names.tolist())
                             for row, (shard, bucket) in enumerate(rows)]
                part, row, shard, buckets = zip(*found) if found else [()] * 4
                yield pa.RecordBatch.from_pydict(
                    {c: batch.column(c).take(pa.array(row, pa.int64())) for c in ("vec_id", "vector")}
                    | {"part": pa.array(part, pa.int64()), "shard": pa.array(shard, pa.int64()),
                       "buckets": pa.array(buckets, pa.list_(pa.int64()))})
        return work

    schema = (f"{', '.join(f'{c} {kind}' for c, kind in rows.dtypes)}, "
              "part long, shard long, buckets array<long>")
    held = others.mapInArrow(hashed(False), schema)
    probes = asked.mapInArrow(hashed(True), schema)
    # Large shards are split; their queries go to every part.
    together = max(1, COMPONENTS // size)
    large = stored(held.groupBy("part", "shard").agg(
        F.ceil(F.count("*") / together).alias("splits")).where("splits > 1"), "neighbours")
    held = held.join(large, ["part", "shard"], "left").withColumn(
        "split", F.pmod(F.xxhash64("vec_id"), F.coalesce("splits", F.lit(1))))
    probes = probes.join(large, ["part", "shard"], "left").withColumn(
        "split", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("splits", F.lit(1)) - 1)))
    one = F.lit(1)
    if asked.count() > QUERIES:
        # Where very many queries visit one shard, they take turns, each with a copy of that shard.
        crowded = stored(probes.groupBy("part", "shard", "split").agg(
            F.ceil(F.count("*") / QUERIES).cast("int").alias("turns")).where("turns > 1"), "neighbours")
        held, probes = (x.join(crowded, ["part", "shard", "split"], "left") for x in (held, probes))
        one = F.coalesce("turns", one)
    found = stored(_best(_compare(held, probes, size, k, one), k), "neighbours")

    short = stored(asked.join(found.groupBy("query_id").count().where(F.col("count") >= k),
                              F.col("vec_id") == F.col("query_id"), "left_anti"), "neighbours")
    if short.isEmpty():
        return found
    blocks = -(-others.count() // together)
    zero = F.lit(0).cast("long")
    alone = {"part": zero, "shard": zero, "buckets": F.array(zero)}
    rest = _compare(
        others.withColumns(alone | {"split": F.pmod(F.xxhash64("vec_id"), F.lit(blocks))}),
        short.withColumns(alone).withColumn("split", F.explode(F.sequence(
            zero, F.lit(blocks - 1).cast("long")))), size, k, F.lit(-(-short.count() // QUERIES)))
    return found.join(short, F.col("query_id") == short["vec_id"], "left_anti").union(_best(rest, k))


def _compare(held: DataFrame, probes: DataFrame, size: int, k: int, turns: Column) -> DataFrame:
    """The ``k`` nearest rows of each query within the buckets that it visits in every shard.

    The queries of a shard are dealt to ``turns``, each of which meets all its rows.
    """
    def work(rows: pa.Table) -> pa.Table:
        table, asked = rows.filter(pc.invert(rows["asks"])), rows.filter(rows["asks"])
        result = []
        if len(table) and len(asked):
            table = table.sort_by("vec_id")
            ids, values = table["vec_id"].to_numpy(), _matrix(table["vector"], size)
            squares = (values ** 2).sum(axis=1)
            buckets, place = np.unique(pc.list_flatten(table["buckets"]).to_numpy(), return_inverse=True)
            for some in asked.to_batches(max_chunksize=64):
                queries, vectors = some["vec_id"].to_numpy(), _matrix(some["vector"], size)
                visited = np.array([np.isin(buckets, x.values.to_numpy()) for x in some["buckets"]])
                # Squared distances less the query's own square, good enough to choose candidates.
                rough = squares - 2 * vectors @ values.T
                rough[~visited[:, place] | (queries[:, None] == ids)] = np.inf
                for query, vector, row in zip(queries, vectors, rough):
                    bound = np.partition(row, k - 1)[k - 1] if len(row) > k else np.inf
                    slack = 1e-9 * (squares.max() + vector @ vector)
                    near = np.flatnonzero((row <= bound + slack) & (row < np.inf))
                    scores = np.sqrt(((values[near] - vector) ** 2).sum(axis=1))
                    best = np.argsort(scores, kind="stable")[:k]
                    result.append((np.full(len(best), query), ids[near[best]], scores[best]))
        columns = [np.concatenate(c) for c in zip(*result)] or [np.empty(0, np.int64)] * 2 + [np.empty(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    columns = ["part", "shard", "split", "vec_id", "vector", "buckets"]
    turn = F.explode(F.sequence(F.lit(0), turns - 1))
    both = held.select(*columns, F.lit(False).alias("asks"), turn.alias("turn")).union(
        probes.select(*columns, F.lit(True).alias("asks"),
                      F.pmod(F.xxhash64("vec_id"), turns).cast("int").alias("turn")))
    return both.groupBy("part", "shard", "split", "turn").applyInArrow(
        work, "query_id long, vec_id long, score double")


def _best(found: DataFrame, k: int) -> DataFrame:
    """Merge what the tables found and keep the nearest."""
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    return nearest(read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
