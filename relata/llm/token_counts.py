"""Exact token counts of whole documents for a SentencePiece model.

A token never spans two neighbouring characters that no vocabulary piece holds side by
side.  Such a place is a *stable boundary*: the text before it and the text after it
are tokenized independently of each other.  The space before a word is one in every
model that splits at white space.  Two things follow:

- Ordinary documents are counted word by word, and counts of words seen before are
  looked up.
- Huge documents are encoded as overlapping chunks with offsets.  Two neighbouring
  chunks are spliced at a stable boundary that both tokenizations have in their overlap.
  Where they have none in common, the overlap is widened and the chunk encoded again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache

import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.llm.tables import read, with_python

MARK = "▁"  # how the vocabulary writes a space
SPACED = re.compile(" +[^ ]*")


class TokenCounter:
    """Counts tokens as ``SentencePieceProcessor.encode`` gives them, in bounded memory.

    Texts of up to ``chunk`` characters are counted by word; longer ones by overlapping
    chunks of that many characters, with ``overlap`` more at first.  Words of about
    ``remembered`` characters in all are kept with their counts.
    """

    def __init__(self, model_file: str, chunk: int = 65_536, overlap: int = 256,
                 remembered: int = 5_000_000):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.chunk, self.overlap, self.remembered = chunk, overlap, remembered
        pieces = [self.model.id_to_piece(i).replace(MARK, " ") for i in range(len(self.model))
                  if not self.model.is_control(i) and not self.model.is_byte(i)]
        self.joined = {p[i:i + 2] for p in pieces for i in range(len(p) - 1)}
        # A model may rewrite its input or let pieces span words; its texts are encoded whole.
        self.splits = (not any(" " in p.lstrip(" ") for p in pieces)
                       and all(self.model.normalize(x) == y for x, y in
                               (("a  b ", f"{MARK}a{MARK}{MARK}b{MARK}"),
                                ("ﬁ①　\t\n", f"{MARK}ﬁ①　\t\n"))))
        self.words, self.held = {"": 1}, 0  # a space with no word after it is one token

    def count(self, texts: list[str | None]) -> list[int]:
        """The number of tokens of each text; 0 for empty and null ones."""
        texts = [(t or "").replace(MARK, " ") for t in texts]
        if not self.splits:
            return [len(self.model.encode(t)) for t in texts]
        short = [self.split(t) if len(t) <= self.chunk else [] for t in texts]
        if self.held > self.remembered:
            self.words, self.held = {"": 1}, 0
        new = list(set().union(*short).difference(self.words))
        self.words.update(zip(new, map(len, self.model.encode(new, num_threads=1))))
        self.held += sum(map(len, new))
        return [sum(map(self.words.__getitem__, words)) if len(t) <= self.chunk
                else self.count_huge(t) for t, words in zip(texts, short)]

    @staticmethod
    def split(text: str) -> list[str]:
        """The words of a text, each without the space before it."""
        if "  " in text or text[:1] == " ":
            return [x[1:] for x in SPACED.findall(" " + text)]
        return text.split(" ") if text else []

    def starts(self, data: bytes, start: int, stop: int) -> list[int]:
        """Where each token of ``data[start:stop]`` starts, as offsets in ``data``."""
        chunk = data[start:stop].decode()
        return [start + p.begin for p in self.model.encode(chunk, return_type="proto").pieces]

    def count_huge(self, text: str) -> int:
        """Splice the tokenizations of overlapping chunks."""
        data = text.encode()
        total, start, done, overlap = 0, 0, 0, self.overlap
        after, stop = whole(data, self.chunk), whole(data, self.chunk + overlap)
        here = self.starts(data, 0, stop)
        while stop < len(data):
            end = whole(data, after + self.chunk + self.overlap)
            there = self.starts(data, after, end)
            cut = self.common(data, here, there, after, stop)
            if cut is None and end < len(data):
                overlap *= 2
                stop = whole(data, after + overlap)
                here = self.starts(data, start, stop)
            elif cut is None:
                here, stop = self.starts(data, start, end), end
            else:
                total += sum(done <= b < cut for b in here)
                start, done, here, overlap = after, cut, there, self.overlap
                after, stop = whole(data, start + self.chunk), end
        return total + sum(b >= done for b in here)

    def common(self, data: bytes, here: list[int], there: list[int], after: int,
               before: int) -> int | None:
        """The first stable boundary between two offsets at which both chunks start a token."""
        return next((b for b in sorted(set(here).intersection(there)) if after < b < before
                     and data[b - 4:b].decode(errors="ignore")[-1:]
                     + data[b:b + 4].decode(errors="ignore")[:1] not in self.joined), None)


def whole(data: bytes, at: int) -> int:
    """The first offset from ``at`` on that does not cut a character."""
    while at < len(data) and data[at] & 0xC0 == 0x80:
        at += 1
    return min(at, len(data))


@lru_cache(maxsize=1)
def counter_for(model_file: str) -> TokenCounter:
    """The counter of this worker process, which serves many tasks."""
    return TokenCounter(model_file)


def count_tokens(docs: DataFrame, model_file: str, text: str = "text",
                 limit: int = 4096) -> DataFrame:
    """Replace the text column by ``n_bytes``, ``n_tokens`` and ``over_limit``.

    Null and empty texts have 0 bytes and 0 tokens.  Every row gives one row; other
    columns pass through, except those named like the three results, which give way.
    """
    def start() -> Callable[[list], list[list]]:
        counter = counter_for(model_file)
        return lambda texts: [counter.count(texts)]

    others = [c for c in docs.columns
              if c.lower() not in ("n_bytes", "n_tokens", "over_limit", text.lower())]
    filled = F.coalesce(F.col(text), F.lit(""))
    counted = with_python(docs.select(*others, F.octet_length(filled).cast("long").alias("n_bytes"),
                                      filled.alias("text")),
                          "text", "n_tokens long", start)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 4,096-token context."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read(spark, data_dir, "documents").select("doc_id", "text"), model)
