"""Toxic documents, found by a small convolutional network over words.

Words are hashed, and hashes have embeddings.  Filters of several widths slide over the
whole text, each keeps its strongest response, and a logistic layer turns these into a
probability.  One insult in a long text is thus as visible as in a short one.

The network is trained on every labelled document.  Words whose share among toxic documents
differs by more than chance from that among others have embeddings; near copies count once
there.  Spark's tasks add up the gradients of each training step, and then the wrong verdicts
at every threshold.  The best one of each language is put at a score of 0.5.  The language is
told by the text's frequent words.
"""

from __future__ import annotations

import copy
import math
import re
import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.llm.languages import FREQUENT_WORDS
from relata.llm.tables import read, slices, stored, unused, with_python

#: The size of an embedding, and the filters of each width.
SIZE, WIDTHS, FILTERS = 8, (1, 2, 3), 4
#: Documents that a word must be in to have an embedding.
LEAST_DOCUMENTS = 3
#: Rows of ids that are sent to every task, so that the texts needn't be shuffled to join them.
SENT_ROWS = 1_000_000
#: Words scored at once.
BLOCK = 1 << 16
#: Thresholds that are tried, and how many documents of all languages count beside a language's own.
THRESHOLDS, OTHERS = np.linspace(-10, 10, 201), 20

#: Odd numbers that each give another order of phrases.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)

#: Characters of scripts that put no space between words count as a word each.
ALONE = "぀-ヿ㐀-䶿一-鿿"
WORD = re.compile(rf"[{ALONE}]|[^\W_{ALONE}]+")
GAP = re.compile(r"[\W_]")


class _Hashes(dict):
    """The hash of every word met so far."""

    def __missing__(self, word: str) -> int:
        if len(self) > 1 << 18:
            self.clear()
        self[word] = found = zlib.crc32(word.encode("utf-8", "replace"))
        return found


_hashes = _Hashes()


def word_hashes(text: str) -> np.ndarray:
    """The hash of each word of a text, upper and lower case alike."""
    parts = [np.fromiter(map(_hashes.__getitem__, words), np.uint32, len(words))
             for piece in slices(text, GAP) for words in [WORD.findall(piece.lower())]]
    return np.concatenate(parts)


def rows_of(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The places of hashes in the sorted ``known`` ones, counted from 1; 0 for others."""
    at = np.searchsorted(known, hashes)
    return np.where(known.take(at, mode="clip") == hashes, at + 1, 0) if len(known) else at


#: Hashes of frequent words, and for each the languages that it is frequent in.
FREQUENT = np.unique(word_hashes(" ".join(FREQUENT_WORDS.values())))
SPOKEN = np.zeros((len(FREQUENT) + 1, len(FREQUENT_WORDS)), np.int64)
for _number, _words in enumerate(FREQUENT_WORDS.values()):
    SPOKEN[rows_of(word_hashes(_words), FREQUENT), _number] = 1


class Network:
    """Embeddings, filters by width, the logistic layer and a threshold for each language."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        peaks = len(WIDTHS) * FILTERS
        self.known = np.empty(0, np.uint32)  # hashes of words with an embedding, sorted
        self.words = np.zeros((1, SIZE), np.float32)  # the first is for all other words
        self.filters = [draw.normal(0, 0.1, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.offsets = np.zeros(peaks, np.float32)
        self.weights = np.full(peaks, 0.3, np.float32)
        self.bias = np.full(1, -1, np.float32)
        self.thresholds = np.zeros(len(FREQUENT_WORDS) + 1)  # the last is for unknown languages

    def values(self) -> list[np.ndarray]:
        """All that training changes."""
        return [self.words, *self.filters, self.offsets, self.weights, self.bias]

    def peaks(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response to rows of embeddings, and where it begins."""
        values = self.words[rows]
        best, places = [], []
        for filters in self.filters:
            n = len(rows) - len(filters) + 1
            found = sum(values[j:n + j] @ f for j, f in enumerate(filters))
            places.append(at := found.argmax(axis=0))
            best.append(found[at, np.arange(FILTERS)])
        return np.concatenate(best) + self.offsets, np.concatenate(places)

    def logit(self, hashes: np.ndarray) -> float:
        """The logit of a whole text; one without words is the end of a text alone."""
        rows = ended(rows_of(hashes, self.known))
        best = np.max([self.peaks(rows[at:at + BLOCK + max(WIDTHS) - 1])[0]
                       for at in range(0, len(rows) - max(WIDTHS) + 1, BLOCK)], axis=0)
        return float(np.maximum(best, 0) @ self.weights + self.bias[0])

    def score(self, text: str) -> float:
        """The probability that a text is toxic, 0.5 at its language's threshold."""
        hashes = word_hashes(text)
        return _sigmoid(self.logit(hashes) - self.thresholds[language(hashes)])


def ended(words: np.ndarray) -> np.ndarray:
    """A text's words and its end, which every filter can reach."""
    return np.concatenate([words, np.zeros(max(WIDTHS), words.dtype)])


def language(hashes: np.ndarray) -> int:
    """The number of the language whose frequent words are most frequent, or one more for none."""
    times = np.bincount(rows_of(hashes, FREQUENT), minlength=len(SPOKEN)) @ SPOKEN
    return int(times.argmax()) if times.any() else len(FREQUENT_WORDS)


def _sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-x)) if x > -500 else 0.0


def shortened(rows: np.ndarray) -> np.ndarray:
    """Rows of embeddings without the middle of long runs of other words, which no filter tells apart."""
    widest, kept = max(WIDTHS), np.ones(len(rows), bool)
    kept[widest:] = np.any([rows[j:len(rows) - widest + j] for j in range(widest + 1)], axis=0)
    return rows[kept]


def least_phrases(hashes: np.ndarray) -> list[int]:
    """Hashes of a text's smallest phrases of three words, one in each of four orders, taken by threes.

    Near copies share three of the four; other texts hardly ever do, in however many documents.
    """
    words = ended(hashes).astype(np.uint64)
    a, b, c = (words[j:j + max(1, len(words) - 3)] for j in range(3))
    phrases = (a << np.uint64(32) | b) * np.uint64(MULTIPLIERS[0]) ^ c
    least = [int((phrases * np.uint64(k)).min()) for k in MULTIPLIERS]
    return [hash((*least[:i], *least[i + 1:])) for i in range(len(least))]


def originals(parts) -> list[np.ndarray]:
    """For each part the places of the texts that aren't near copies of earlier ones.

    This is for texts at hand; ``distinct_texts`` does the same to a table.
    """
    seen, result = set(), []
    for values, _ in parts:
        places = []
        for place, text in enumerate(values):
            least = set(enumerate(least_phrases(np.frombuffer(text, np.uint32))))
            if seen.isdisjoint(least):
                places.append(place)
            seen |= least
        result.append(np.array(places, int))
    return result


def _sent(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.count() <= SENT_ROWS else rows


def labelled_texts(docs: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """Every labelled document: its words' hashes, its language and its least phrases."""
    def start():
        def encode(texts):
            hashes = [word_hashes(t or "") for t in texts]
            return [[h.tobytes() for h in hashes], [language(h) for h in hashes],
                    *zip(*map(least_phrases, hashes))]
        return encode

    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).groupBy(
        "doc_id").agg(F.min("toxic").cast("int").alias("label"))
    texts = docs.select("doc_id", F.col(text).alias("value")).join(_sent(known), "doc_id").select(
        "label", F.xxhash64("doc_id", F.lit(1)).alias("place"), "value")
    phrases = [f"phrase_{i}" for i in range(len(MULTIPLIERS))]
    added = ", ".join(["value binary", "language int", *(f"{name} long" for name in phrases)])
    return stored(with_python(texts, "value", added, start).select(
        "label", "language", "place", "value", F.array(*phrases).alias("phrases"),
        F.monotonically_increasing_id().alias("row")), "training")


def distinct_texts(texts: DataFrame) -> DataFrame:
    """The labelled texts that aren't near copies of others before them, in the order of ``place``.

    Left in, a group of copies would make all its words look typical of its label.
    """
    first = texts.select(F.struct("place", "row").alias("first"), F.posexplode("phrases")).groupBy(
        "pos", "col").agg(F.min("first").alias("first"))
    rows = first.groupBy(F.col("first.row").alias("row")).count().where(
        F.col("count") == len(MULTIPLIERS))
    return texts.join(_sent(stored(rows.select("row"), "training")), "row", "left_semi")


def _by_label(rows: DataFrame) -> np.ndarray:
    """The number of rows of each label."""
    found = dict(rows.groupBy("label").count().collect())
    return np.array([found.get(0, 0), found.get(1, 0)], float)


def telling_words(texts: DataFrame, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of words that tell the labels apart, and how many texts of each label hold them.

    A word's likelihood ratio has to be larger than the largest that as many words would reach by chance.
    """
    def count(batches):
        for batch in batches:
            found = [np.unique(np.frombuffer(v.as_py(), np.uint32)) for v in batch.column("value")]
            hashes, places = np.unique(np.concatenate([np.empty(0, np.uint32), *found]), return_inverse=True)
            labels = np.repeat(batch.column("label").to_numpy(), [len(x) for x in found])
            yield pa.RecordBatch.from_pydict({"hash": hashes.astype(np.int64)} | {
                name: np.bincount(places[labels == label], minlength=len(hashes)).astype(np.int64)
                for label, name in enumerate(("clean", "toxic"))})

    toxic, clean = F.col("toxic"), F.col("clean")
    held = stored(texts.select("label", "value").mapInArrow(count, "hash long, clean long, toxic long")
                  .groupBy("hash").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
                  .where(toxic + clean >= LEAST_DOCUMENTS), "training")
    ratio = sum(2 * n * F.log(F.greatest(n, F.lit(1)) / ((toxic + clean) * F.lit(float(share))))
                for n, share in zip((clean, toxic), counts / counts.sum()))
    rows = held.where(ratio > 2 * math.log(max(held.count(), 1))).orderBy("hash").collect()
    return (np.array([r["hash"] for r in rows], np.uint32),
            np.array([[r["clean"] for r in rows], [r["toxic"] for r in rows]], float))


def _start(net: Network, known: np.ndarray, held: np.ndarray, texts: np.ndarray) -> None:
    """Give telling words an embedding that tells how toxic the texts with them are."""
    draw = np.random.default_rng(0)
    share = (held.sum(axis=0) + 1) / (texts.sum() + 2)
    error = np.sqrt(share * (1 - share) * (1 / texts).sum())
    net.known = known
    net.words = np.zeros((len(known) + 1, SIZE), np.float32)
    net.words[1:] = draw.normal(0, 0.02, (len(known), SIZE))
    # Both sure and strong: a common word is seldom strong, a rare one seldom sure.
    sure = (held[1] / texts[1] - held[0] / texts[0]) / error
    strong = np.log((held[1] + 0.5) / texts[1]) - np.log((held[0] + 0.5) / texts[0])
    net.words[1:, 0] = np.clip(np.minimum(sure / 4, strong / 2), 0, 2)
    for filters in net.filters:
        filters[:, 0] += 0.5 / len(filters)


def examples_of(texts: DataFrame, known: np.ndarray) -> DataFrame:
    """All texts as rows of embeddings, with their number where these, label and language are alike."""
    def start():
        return lambda values: [[shortened(ended(rows_of(np.frombuffer(v, np.uint32), known)))
                                .astype(np.int32).tobytes() for v in values]]

    rows = with_python(texts.select("label", "language", "value"), "value", "value binary", start)
    alike = rows.groupBy("label", "language", "value").agg(F.count("*").alias("times"))
    # Every step reads all of them, so each core gets a share, however small they are.
    return stored(alike.repartition(alike.sparkSession.sparkContext.defaultParallelism), "training")


def summed(examples: DataFrame, shape: tuple[int, ...], add: Callable) -> np.ndarray:
    """What ``add`` adds to an array of zeros over all examples.

    It is given the array, texts as rows of embeddings, and arrays of labels, languages and times.
    """
    def run(batches):
        total = np.zeros(shape)
        for batch in batches:
            if batch.num_rows:
                add(total, [np.frombuffer(v, np.int32) for v in batch.column("value").to_pylist()],
                    *(batch.column(c).to_numpy() for c in ("label", "language", "times")))
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"place": places, "value": total.ravel()[places]})

    found = examples.mapInArrow(run, "place long, value double").groupBy("place").agg(
        F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.ravel()[found.column("place").to_numpy()] = found.column("value").to_numpy()
    return total


def _split(total: np.ndarray, values: list[np.ndarray]) -> list[np.ndarray]:
    """A flat array as views with the shapes of ``values``."""
    parts = np.split(total, np.cumsum([x.size for x in values])[:-1])
    return [part.reshape(x.shape) for part, x in zip(parts, values)]


def _add_gradients(net: Network, counts: np.ndarray, total: np.ndarray, texts: list[np.ndarray],
                   labels: np.ndarray, times: np.ndarray) -> None:
    """Add the gradients of texts to ``total``; each label weighs half."""
    grads = _split(total, net.values())
    best, words = [], []
    for rows in texts:
        found, places = net.peaks(rows)
        best.append(found)
        words.append(rows.take(places[:, None] + np.arange(max(WIDTHS)), mode="clip"))
    best, words = np.array(best), np.array(words)
    open_ = np.maximum(best, 0)
    scores = 1 / (1 + np.exp(-np.clip(open_ @ net.weights + net.bias[0], -500, 500)))
    error = (scores - labels) * times / (2 * counts[labels])
    back = error[:, None] * net.weights * (best > 0)
    for w, (filters, grad) in enumerate(zip(net.filters, grads[1:])):
        of = slice(w * FILTERS, (w + 1) * FILTERS)
        for j, f in enumerate(filters):
            at = words[:, of, j]
            grad[j] += np.einsum("tfs,tf->sf", net.words[at], back[:, of])
            np.add.at(grads[0], at, back[:, of, None] * f.T)
    grads[-3] += back.sum(axis=0)
    grads[-2] += error @ open_
    grads[-1] += error.sum()


def train(net: Network, examples: DataFrame, counts: np.ndarray, steps: int = 15, rate: float = 0.05) -> None:
    """Improve a network by gradient descent (Adam); each step takes all examples."""
    values, draw = net.values(), np.random.default_rng(0)
    rates = [rate / 10, *[rate] * (len(values) - 1)]  # slow where few texts speak for a value
    state = [(np.zeros_like(x), np.zeros_like(x)) for x in values]
    for step in range(1, steps + 1):
        slower = 1 - (step - 1) / steps
        # Some words are left out, so that the network doesn't lean on one of them.
        left = draw.random(len(net.words)) >= 0.1
        left[0] = False
        partial = copy.copy(net)
        partial.words = net.words * left[:, None]

        def add(total, texts, labels, languages, times, partial=partial):
            _add_gradients(partial, counts, total, texts, labels, times)

        grads = _split(summed(examples, (sum(x.size for x in values),), add), values)
        grads[0][~left] = 0
        for x, g, speed, (mean, square) in zip(values, grads, rates, state):
            mean += 0.1 * (g - mean)
            square += 0.001 * (g * g - square)
            x -= slower * speed * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-2 * (x is net.words) + 1e-8)


def calibrate(net: Network, examples: DataFrame) -> None:
    """Set each language's threshold where the fewest documents are judged wrongly.

    Languages with few examples lean on those of all languages.
    """
    def add(total, texts, labels, languages, times):
        logits = np.array([np.maximum(net.peaks(rows)[0], 0) @ net.weights + net.bias[0] for rows in texts])
        wrong = (logits[:, None] >= THRESHOLDS) != labels[:, None]
        np.add.at(total[:, :-1], languages, times[:, None] * wrong)
        np.add.at(total[:, -1], languages, times)

    found = summed(examples, (len(net.thresholds), len(THRESHOLDS) + 1), add)
    wrong = found[:, :-1] + OTHERS * found[:, :-1].sum(axis=0) / max(found[:, -1].sum(), 1)
    for number, row in enumerate(wrong):
        net.thresholds[number] = THRESHOLDS[np.isclose(row, row.min())].mean()


def fit(docs: DataFrame, labels: DataFrame, text: str = "text") -> Network:
    """Train on all labelled documents (``labels`` has ``doc_id`` and ``toxic``, 0 or 1).

    Without examples of both labels the network answers their share.
    """
    net, texts = Network(), labelled_texts(docs, labels, text)
    counts, distinct = _by_label(texts), distinct_texts(texts)
    once = _by_label(distinct)
    if not once.all():
        net.bias[:] = math.log((counts[1] + 1) / (counts[0] + 2))
        return net
    _start(net, *telling_words(distinct, once), once)
    examples = examples_of(texts, net.known)
    train(net, examples, counts)
    calibrate(net, examples)
    return net


def score(docs: DataFrame, net: Network, name: str, text: str = "text") -> DataFrame:
    """Add each whole text's score under ``name``; null texts count as empty ones."""
    def start():
        return lambda texts: [[net.score(t or "") for t in texts]]

    copy = unused(docs, "_words")
    return with_python(docs.withColumn(copy, F.col(text)), copy, f"`{name}` double", start)


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept for testing: a fifth of all, by a hash of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity by a network trained on the labelled ones."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    net = fit(docs, read(spark, data_dir, "labels").where(~held_out()))
    return score(docs, net, "score").select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
