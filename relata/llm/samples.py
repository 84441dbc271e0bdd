"""Bounded samples of labelled documents, with their whole texts, for training on the driver."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.llm.tables import stored, with_python

#: Bytes of texts that the driver holds at once.
PART_BYTES = 32 << 20
#: Batches drawn from one part before the next part is read.
BATCHES = 100

Part = tuple[list[bytes], np.ndarray]


class Sample:
    """Up to ``rows`` documents of each label (0 and 1), picked by a hash of their id.

    ``labels`` has ``doc_id`` and the column ``label``.  The number of documents is bounded,
    their lengths are not, so they are read in parts of about ``PART_BYTES``.  ``encode``
    starts a function that turns binary texts into other bytes, in Spark's tasks.
    ``counts`` has the number of documents of each label in all ``labels``.
    """

    def __init__(self, docs: DataFrame, labels: DataFrame, label: str, rows: int,
                 text: str = "text", encode: Callable | None = None):
        known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).groupBy(
            "doc_id").agg(F.min(label).alias("label"))
        counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
        self.counts = [counts.get(0, 0), counts.get(1, 0)]
        bad, good = (known.where(F.col("label") == x).orderBy(F.xxhash64("doc_id"), "doc_id")
                     .limit(rows) for x in (0, 1))
        # At most 2 * rows ids and labels are sent to every task.
        texts = docs.select("doc_id", F.col(text).cast("binary").alias("value")).join(
            F.broadcast(bad.union(good)), "doc_id").select(
            "label", F.xxhash64("doc_id", F.lit(1)).alias("place"), "value")
        self.rows = stored(texts if encode is None else
                           with_python(texts, "value", "value binary", encode), "training")
        size = self.rows.agg(F.sum(F.octet_length("value"))).first()[0] or 0
        self.parts = 1 + size // PART_BYTES
        self.part = lru_cache(maxsize=1)(self._part)

    def _part(self, number: int) -> Part:
        rows = self.rows.where(F.pmod("place", F.lit(self.parts)) == number).collect()
        rows.sort(key=lambda r: (r["place"], r["label"], r["value"] or b""))
        return [bytes(r["value"] or b"") for r in rows], np.array([r["label"] for r in rows], int)

    def __iter__(self) -> Iterator[Part]:
        return map(self.part, range(self.parts))

    def both_labels(self) -> bool:
        return self.rows.select("label").distinct().count() == 2


def endless(parts: Iterable[Part]) -> Iterator[Part]:
    """The parts again and again."""
    return chain.from_iterable(parts for _ in count())


def batches(parts: Iterable[Part], size: int, seed: int = 0) -> Iterator[list[tuple[bytes, int]]]:
    """Random batches of texts with their labels, half of each label that a part has."""
    draw = np.random.default_rng(seed)
    for values, labels in parts:
        of_label = [of for of in (np.flatnonzero(labels == x) for x in (0, 1)) if len(of)]
        for _ in range(BATCHES if of_label else 0):
            yield [(values[i], int(labels[i])) for of in of_label
                   for i in draw.choice(of, size // len(of_label))]
