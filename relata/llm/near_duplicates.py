"""Near-duplicate documents by SimHash fingerprints, searched with vantage-point trees.

Fingerprints that differ in few bits are found exactly.  Each of three trees looks at a
third of the bits: two fingerprints within ``distance`` bits differ in at most
``distance // 3`` of one third.  Every level of a tree has a vantage point and a radius and
sends a fingerprint inside or outside.  By the triangle inequality a close pair can be parted
only if its outer half lies within that bound of the radius, so such fingerprints are also
sent inside.  Every close pair therefore meets in a shard of some tree, where it is compared
on all its bits.

Copies share a fingerprint and are compared once.  In a shard, a fingerprint that has been
linked is taken out of the search, so a large group of near copies gives one link for each
member instead of all pairs.
"""

from __future__ import annotations

import math
import random
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.llm.components import components
from relata.llm.tables import read, stored, with_python

SHINGLE, DISTANCE, SEED = 4, 4, 42
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
#: The thirds of the bits that the trees look at.
THIRDS = ((0, 22), (22, 43), (43, 64))
#: The part of a shard's fingerprints that a level keeps together: about a half goes
#: inside, a half outside, and a sixth, near the radius, both ways.
KEPT = 0.6


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text's shingles, 0 for a text without words.

    Words are split at ASCII white space and A-Z are lower-cased.  A bit is set if more
    than half of the shingles' XXH64 hashes have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:max(1, len(words) - shingle + 1)].tolist()
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    counts = np.zeros(2048, np.int64)
    for at in range(0, len(starts), 65_536):
        cuts = map(slice, starts[at:at + 65_536], ends[at:at + 65_536])
        hashes = b"".join(map(xxhash.xxh64_digest, map(joined.__getitem__, cuts), repeat(SEED)))
        octets = np.frombuffer(hashes, np.uint8).reshape(-1, 8) + np.arange(1792, -1, -256)
        counts += np.bincount(octets.ravel(), minlength=2048)
    ones = np.einsum("ov,vb->ob", counts.reshape(8, 256), BITS.astype(np.int64)).ravel()
    return int.from_bytes(np.packbits(2 * ones > len(starts), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """Replace the text column by its ``fingerprint``, a signed 64-bit integer."""
    def start():
        return lambda texts: [[_signed(fingerprint(t or b"", shingle)) for t in texts]]

    others = [c for c in docs.columns if c.lower() not in ("fingerprint", text.lower())]
    return with_python(docs.select(*others, F.col(text).cast("binary").alias("text")),
                       "text", "fingerprint long", start)


def _signed(value: int) -> int:
    return value - (value >> 63 << 64)


def shards(points: np.ndarray, levels: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """The shards that each fingerprint (uint64) belongs to: row numbers and shard numbers."""
    rows, paths = [], []
    for tree, (low, high) in enumerate(THIRDS):
        mask = (1 << high) - (1 << low)
        vantage = random.Random(tree)
        row, path = np.arange(len(points)), np.full(len(points), tree, np.int64)
        for _ in range(levels):
            point = np.uint64(vantage.getrandbits(64) & mask)
            away = np.bitwise_count(points[row] & np.uint64(mask) ^ point)
            radius = (high - low) // 2
            outside = away > radius
            near = outside & (away <= radius + distance // len(THIRDS))
            row = np.concatenate([row, row[near]])
            path = np.concatenate([2 * path + outside, 2 * path[near]])
            # The three trees' numbers stay apart: each starts from its own number.
        rows.append(row)
        paths.append(path)
    return np.concatenate(rows), np.concatenate(paths)


def stars(points: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Link each of the distinct ``points`` to one root of its component at this distance."""
    rest, members, roots = np.sort(points), [], []
    while len(rest):
        near = np.bitwise_count(rest[:64, None] ^ rest) <= distance
        linked = np.flatnonzero(np.count_nonzero(near, axis=1) > 1)
        if not len(linked):
            rest = rest[64:]
            continue
        root = rest[linked[0]]
        front, rest = rest[linked[:1]], np.delete(rest, slice(0, linked[0] + 1))
        while len(front) and len(rest):
            now, front = front[:64], front[64:]
            near = (np.bitwise_count(now[:, None] ^ rest) <= distance).any(axis=0)
            if near.any():
                members.append(found := rest[near])
                roots.append(np.full(len(found), root))
                front, rest = np.concatenate([front, found]), rest[~near]
    none = np.empty(0, np.uint64)
    return np.concatenate([none, *members]), np.concatenate([none, *roots])


def close_links(points: DataFrame, distance: int = DISTANCE, shard_rows: int = 2000) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``distance`` bits.

    Not every close pair is linked directly, but any two are connected through links.
    A shard holds 8 bytes for each distinct fingerprint; ``shard_rows`` is how many it
    has on average.
    """
    count = points.count()
    levels = max(0, math.ceil(math.log(max(count, 1) / shard_rows) / -math.log(KEPT)))

    def deal(batches):
        for batch in batches:
            values = batch.column(0).to_numpy()
            row, path = shards(values.view(np.uint64), levels, distance)
            yield pa.RecordBatch.from_pydict({"shard": path, "fingerprint": values[row]})

    def link(table: pa.Table) -> pa.Table:
        values = table.column("fingerprint").to_numpy().view(np.uint64)
        a, b = stars(values, distance)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    dealt = points.select("fingerprint").mapInArrow(deal, "shard long, fingerprint long")
    return dealt.groupBy("shard").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """The ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    ``component_id`` is the smallest id among the documents connected by fingerprints that
    differ in at most ``distance`` bits; null ids are passed over.  Null, empty and blank
    texts have fingerprint 0 and link like any other.  Repeated rows stay.
    """
    marked = stored(fingerprints(docs.select(F.col(doc_id).alias("doc_id"),
                                             F.col(text).alias("text")), "text", shingle),
                    "near_duplicates")
    first = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")),
                   "near_duplicates")
    roots = stored(components(close_links(first, distance)), "near_duplicates")
    rooted = stored(first.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root")), "near_duplicates")
    # Written before the join, so that Spark can split a component with very many members.
    smallest = stored(rooted.groupBy("root").agg(F.min("least_id").alias("component_id")), "near_duplicates")
    named = stored(rooted.join(smallest, "root").select("fingerprint", "component_id"),
                   "near_duplicates")
    return marked.join(named, "fingerprint").select(
        F.col("doc_id").alias(doc_id),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id",
                            text: str = "text") -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id.

    Of repeated rows with that id one stays.  Documents without an id stay, as nothing
    tells which of them to prefer.
    """
    marked = near_duplicates(docs, doc_id, text).select(F.col(doc_id).alias("_id"), "component_id")
    # The ids to drop are fewer than those to keep, so Spark can more often send them around.
    dropped = stored(marked.where("_id != component_id").select("_id").distinct(), "near_duplicates")
    repeated = stored(marked.where("_id = component_id").groupBy("_id").count()
                      .where("count > 1").select("_id"), "near_duplicates")
    same = F.col(doc_id) == F.col("_id")
    kept = docs.join(dropped, same, "left_anti")
    return kept.join(repeated, same, "left_anti").unionByName(
        docs.join(repeated, same, "left_semi").dropDuplicates([doc_id]))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return near_duplicates(read(spark, data_dir, "documents"))
