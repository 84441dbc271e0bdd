"""Packing tokenized documents into as few fixed-length sequences as possible.

Documents become pieces of at most one sequence's length.  The pieces are dealt to
groups, and each group packs its own by best-fit decreasing.  A lower bound from
dual-feasible functions then certifies the group: no packing of its pieces can need
fewer sequences than the bound.  A group above its bound gives up its emptiest sequences,
a certified one only its last.  The pieces given up are dealt again and packed together,
until one group holds all that is left or little changes.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.llm.tables import read, stored, with_python

#: How the byte-level vocabulary cuts text before it merges bytes, once runs of white space are parted.
PRETOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
END_OF_TEXT = "<|endoftext|>"
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A run of white space leaves its last character to the next word.
RUN_END = re.compile(f"(?<=[{SPACE}])(?=[{SPACE}][^{SPACE}])")


class Encoder:
    """Token ids of texts, as little-endian 32-bit bytes."""

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.end = len(ranks)
        self.plain = tiktoken.Encoding("plain", pat_str=PRETOKENS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """The ids of one text; the end-of-text mark in it is one token."""
        ids = array("I")
        for number, part in enumerate(text.split(END_OF_TEXT)):
            if number:
                ids.append(self.end)
            for piece in RUN_END.split(part):
                ids.extend(self.plain.encode_ordinary(piece))
        return ids.tobytes()


@lru_cache(maxsize=1)
def encoder_for(ranks_file: str) -> Encoder:
    """The encoder of this worker process, which serves many tasks."""
    return Encoder(ranks_file)


def pieces(docs: DataFrame, ranks_file: str, capacity: int = 2048, text: str = "text",
           end: int = 0) -> DataFrame:
    """Cut each document's ids, closed by the id ``end``, into pieces.

    The text column is replaced by ``piece`` (from 0), ``start``, ``length`` and
    ``ids_crc32``.  A document that fits is one piece; a longer one has full pieces after
    a first one that may be shorter.  A null or empty text is the closing id alone.
    """
    def start():
        encoder, close = encoder_for(ranks_file), array("I", [end]).tobytes()

        def work(texts: list) -> list[list]:
            found = []
            for row, value in enumerate(texts):
                ids = encoder.encode(value or "") + close
                n = len(ids) // 4
                edges = [0, *range(n % capacity or capacity, n + 1, capacity)]
                found += [(row, k, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                          for k, (a, b) in enumerate(zip(edges, edges[1:]))]
            return [list(column) for column in zip(*found)]
        return work

    added = "piece int, start long, length long, ids_crc32 long"
    names = {"piece", "start", "length", "ids_crc32", text.lower()}
    others = [c for c in docs.columns if c.lower() not in names]
    return with_python(docs.select(*others, F.col(text).alias("text")), "text", added, start,
                       several=True)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Each item's bin and its offset there, longest items first into the fullest bin."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by free space
    free, used = 0, 0  # free: a bit for each free space that some bin has
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        if fitting := free >> length:
            space = length + (fitting & -fitting).bit_length() - 1
            number = open_bins[space].pop()
            if not open_bins[space]:
                free ^= 1 << space
        else:
            space, number, used = capacity, used, used + 1
        bins[item], offsets[item] = number, capacity - space
        if not open_bins[space - length]:
            free |= 1 << (space - length)
        open_bins[space - length].append(number)
    return bins, offsets


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins needed, the best of two families of dual-feasible functions."""
    count = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    items, total = np.cumsum(count), np.cumsum(count * size)
    # Items above capacity - t fill a bin each; items below t are left out.
    t = np.arange(1, capacity // 2 + 1)
    best = (items[-1] - items[capacity - t]
            + -(-(total[capacity - t] - total[t - 1]) // capacity)).max(initial=0)
    for k in range(1, 33):  # sizes rounded down to multiples of 1 / k, if not exact already
        scaled = (k + 1) * size
        weight = np.where(scaled % capacity == 0, size * k, scaled // capacity * capacity)
        best = max(best, -(-int((count * weight).sum()) // (capacity * k)))
    return int(best)


def pack(items: DataFrame, capacity: int = 2048, group_rows: int = 50_000,
         released: int = 8) -> DataFrame:
    """Add ``sequence_id`` and a gapless ``offset`` to items with a ``length`` up to ``capacity``.

    Groups hold about ``group_rows`` items.  A group that needs g sequences more than its
    bound gives up its ``released`` * g emptiest ones.  Repeated rows are separate items.
    Columns named like the two results give way to them.
    """
    names = ("sequence_id", "offset", "_spot", "_group", "_open")
    # The random places are written before any shuffle, so a retried task reads the same ones.
    left = stored(items.drop(*names).withColumn("_spot", F.rand()), "packing")
    first, done, before = 0, None, float("inf")
    while True:
        rows = left.count()
        groups = max(1, -(-rows // group_rows))
        # Another exchange must pay: each has at most half the items of the one before.
        last = groups == 1 or rows > before / 2
        packed = stored(_packed(left, capacity, groups, first, 0 if last else released), "packing")
        settled = packed.where("not _open")
        done = settled if done is None else done.unionByName(settled)
        if last:
            return done.drop("_spot", "_open")
        first, before = first + groups, rows
        left = packed.where("_open").drop("sequence_id", "offset", "_open").withColumn(
            "_spot", F.col("_spot") * groups % 1)


def _packed(items: DataFrame, capacity: int, groups: int, first: int, released: int) -> DataFrame:
    """Pack each group by itself and mark the pieces of the sequences that it gives up."""
    def work(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        bins, offsets = best_fit(lengths, capacity)
        filled = np.bincount(bins, lengths)
        gap = len(filled) - fewest_bins(lengths, capacity)
        given = np.zeros(len(filled), bool)
        if released:
            given[np.argsort(filled, kind="stable")[:max(1, gap * released)]] = True
        group = table.column("_group")[0].as_py()
        return (table.drop_columns(["_group"])
                .append_column("sequence_id", pa.array((first + group << 32) + bins))
                .append_column("offset", pa.array(offsets))
                .append_column("_open", pa.array(given[bins])))

    schema = ", ".join(f"`{c}` {kind}" for c, kind in items.dtypes)
    grouped = items.withColumn("_group", F.floor(F.col("_spot") * groups))
    return grouped.groupBy("_group").applyInArrow(
        work, f"{schema}, sequence_id long, offset long, _open boolean")


def packed_documents(spark: SparkSession, data_dir: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces and their places in 2,048-token training sequences."""
    return pack_documents(read(spark, data_dir, "documents"), tokenizer_dir)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents (``doc_id``, ``text``) and pack their pieces."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(pieces(docs.select("doc_id", "text"), ranks))
