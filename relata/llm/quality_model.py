"""A small convolutional network over bytes that scores document quality.

Learned filters slide over the bytes of overlapping chunks that cover the whole document.
A chunk keeps each filter's strongest response.  The document keeps the least, the mean and
the largest of these over its chunks, and a logistic layer turns them into one probability.
Varied prose excites most filters in every chunk; repeated or mangled text does not.

The network is trained in numpy on a bounded sample of labelled documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.llm.samples import Part, Sample, batches, endless
from relata.llm.tables import read, unused, with_python

FILTERS, WIDTH, STRIDE = 16, 5, 2
#: Bytes in half a chunk; chunks overlap by half.
HALF = 128
#: Documents of each label in the training sample.
SAMPLE_DOCUMENTS = 2000
#: Half chunks whose responses are held at once.
ROWS = 1024


class Network:
    """Filters as one weight for each byte value at each place, and the logistic layer."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.filters = draw.normal(0, 0.5, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.weights = np.zeros((3, FILTERS), np.float32)
        self.bias = np.zeros(1, np.float32)

    def responses(self, halves: np.ndarray) -> np.ndarray:
        """Filter responses at every stride of rows of bytes."""
        places = range(0, halves.shape[1] - WIDTH + 1, STRIDE)
        total = np.take(self.filters[0], halves[:, :places.stop:STRIDE], axis=0)
        for j in range(1, WIDTH):
            total += np.take(self.filters[j], halves[:, j:places.stop + j:STRIDE], axis=0)
        return total

    def strongest(self, halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each filter responds most in each row, and how much."""
        responses = self.responses(halves)
        places = responses.argmax(axis=1)
        return places, np.take_along_axis(responses, places[:, None], axis=1)[:, 0]

    def score(self, text: bytes) -> float:
        """The probability that a text is of good quality, from all of its bytes."""
        halves = split_halves(text)
        peaks = np.concatenate([self.responses(halves[at:at + 64]).max(axis=1)
                                for at in range(0, len(halves), 64)])
        return float(_sigmoid(self.logit(_chunks(peaks))))

    def logit(self, chunks: np.ndarray) -> float:
        pooled = np.stack([chunks.min(axis=0), chunks.mean(axis=0), chunks.max(axis=0)])
        return float((pooled * self.weights).sum() + self.bias[0])


def split_halves(text: bytes) -> np.ndarray:
    """The half chunks of a text as rows, each with the bytes that a filter needs after it.

    The last row is moved back to end with the text; a text shorter than a row is repeated
    to fill it, and an empty one is a row of spaces.
    """
    size = HALF + WIDTH - 1
    if len(text) < size:
        text = ((text or b" ") * size)[:size]
    starts = np.minimum(np.arange(0, max(1, len(text) - WIDTH + 1), HALF), len(text) - size)
    return np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), size)[starts]


def _chunks(peaks: np.ndarray) -> np.ndarray:
    return np.maximum(peaks[:-1], peaks[1:]) if len(peaks) > 1 else peaks


def _sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-x)) if x > -500 else 0.0


def train(parts: Iterable[Part], steps: int = 1000, rate: float = 0.01, seed: int = 0) -> Network:
    """Fit a network by gradient descent (Adam) on small batches, half of each label.

    ``parts`` can be gone through again and again; each has whole texts and their labels.
    """
    net = Network(seed)
    values = [net.filters, net.weights, net.bias]
    state = [(np.zeros_like(x), np.zeros_like(x)) for x in values]
    for step, batch in zip(range(1, steps + 1), batches(endless(parts), 32, seed)):
        grads = [np.zeros_like(x) for x in values]
        for text, label in batch:
            halves = split_halves(text)
            places, peaks = (np.concatenate(x) for x in zip(*(
                net.strongest(halves[at:at + ROWS]) for at in range(0, len(halves), ROWS))))
            back = _gradient(net, peaks, label, len(batch), grads)
            row, which = np.nonzero(back)
            at, back = places[row, which] * STRIDE, back[row, which]
            for j in range(WIDTH):
                np.add.at(grads[0][j], (halves[row, at + j], which), back)
        for x, g, (mean, square) in zip(values, grads, state):
            mean += 0.1 * (g - mean)
            square += 0.001 * (g * g - square)
            x -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return net


def _gradient(net: Network, peaks: np.ndarray, label: int, batch: int,
              grads: list[np.ndarray]) -> np.ndarray:
    """Add one document's gradients of the last layer; return that of its rows' peaks."""
    chunks = _chunks(peaks)
    error = (_sigmoid(net.logit(chunks)) - label) / batch
    grads[1] += error * np.stack([chunks.min(axis=0), chunks.mean(axis=0), chunks.max(axis=0)])
    grads[2] += error
    each = np.repeat(error * net.weights[1][None] / len(chunks), len(chunks), axis=0)
    every = np.arange(FILTERS)
    each[chunks.argmin(axis=0), every] += error * net.weights[0]
    each[chunks.argmax(axis=0), every] += error * net.weights[2]
    if len(peaks) == 1:
        return each
    left, back = peaks[:-1] >= peaks[1:], np.zeros_like(peaks)
    back[:-1] += each * left
    back[1:] += each * ~left
    return back


def fit(docs: DataFrame, labels: DataFrame, text: str = "text") -> Network:
    """Train on labelled documents (``labels`` has ``doc_id`` and ``quality``, 0 or 1).

    The sample has the whole texts of up to ``SAMPLE_DOCUMENTS`` of each label.  The bias is
    then set for the labels' true shares.  Without examples of both labels the network
    answers their share.
    """
    sample = Sample(docs, labels, "quality", SAMPLE_DOCUMENTS, text)
    net = train(sample) if sample.both_labels() else Network()
    net.bias += math.log((sample.counts[1] + 1) / (sample.counts[0] + 1))
    return net


def score(docs: DataFrame, net: Network, name: str, text: str = "text") -> DataFrame:
    """Add each whole text's score under ``name``; null texts count as empty ones."""
    def start():
        return lambda texts: [[net.score(t or b"") for t in texts]]

    copy = unused(docs, "_bytes")
    return with_python(docs.withColumn(copy, F.col(text).cast("binary")), copy,
                       f"`{name}` double", start)


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept for testing: a quarter of all, by a hash of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def network(spark: SparkSession, data_dir: str) -> Network:
    """The network trained on a data folder's labels, without those held out."""
    return fit(read(spark, data_dir, "documents"), read(spark, data_dir, "labels").where(~held_out()))


def good_documents(docs: DataFrame, net: Network, least: float = 0.7) -> DataFrame:
    """Keep the documents that score at least ``least``."""
    name = unused(docs, "score")
    return score(docs, net, name).where(F.col(name) >= least).select(*docs.columns)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score by a network trained on the labelled ones."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = score(docs, network(spark, data_dir), "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
