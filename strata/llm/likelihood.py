"""Scoring documents by masked pseudo-likelihood: how well each word fits between its neighbours.

Words are hashed into buckets and the buckets, by their frequency in the whole corpus, put into
classes: frequent ones have a class of their own, the others share.  A small network sees the
classes of the two words on either side of a gap and predicts the word in it in two levels: first its class,
then the word among those of its class, by halving them again and again.  Each halving starts from the
frequencies in the corpus and is shifted by what the network sees, so all words' probabilities
add up to one in every context.  A document's score is the sum of the logarithms over all its words.

The network is trained on every word of every document, where the documents are: each round takes other words
of each text, until all had their turn.  Every task takes steps on its own part, and Spark averages the results
by their weight before the next round.  Only counts and weights, of bounded size, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.frames import bound_arrow_batches, read_table
from strata.llm.words import word_hashes

BUCKET_BITS, MOST_BUCKET_BITS = 16, 20
BYTES_PER_BUCKET = 1 << 12
CLASSES = 128
HIDDEN = 32
REACH = 2
ROUNDS = 3
BATCH, RATE = 2048, 0.05
_CHUNK = 1 << 12


@dataclass
class Vocabulary:
    """The class of each word bucket, and its path to it: for each halving of the class the side the bucket is
    on (1, -1, or 0 where nothing is left to halve) and the log-odds of side 1 by frequency."""

    classes: np.ndarray
    sides: np.ndarray
    odds: np.ndarray
    class_share: np.ndarray


def vocabulary(counts: np.ndarray, classes: int = CLASSES) -> Vocabulary:
    """The most frequent buckets get half of the classes, one each; the others fill the rest evenly."""
    smooth = counts + 0.5
    order = np.argsort(-smooth, kind="stable")
    own = classes // 2
    rest = np.cumsum(smooth[order[own:]])
    of = np.empty(len(counts), dtype=np.int64)
    of[order[:own]] = np.arange(own)
    of[order[own:]] = own + np.minimum((rest - rest[0]) / (rest[-1] - rest[0] + 1) * (classes - own), classes - own - 1)
    total = np.bincount(of, weights=smooth, minlength=classes) + 1e-9
    sides, odds = halvings(smooth[order], of[order])
    back = np.argsort(order)
    return Vocabulary(of, sides[back], odds[back], np.log(total / total.sum()))


def halvings(weights: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sides, log-odds) of every word in the halvings of its class; ``classes`` are sorted."""
    levels = max(int(np.bincount(classes).max() - 1).bit_length(), 1)
    first, end = (np.searchsorted(classes, classes, side) for side in ("left", "right"))
    rank, sums = np.arange(len(classes)) - first, np.concatenate([[0.0], np.cumsum(weights)])
    sides, odds = np.zeros((len(classes), levels), np.int8), np.zeros((len(classes), levels), np.float32)
    for level in range(levels):
        half = 1 << (levels - 1 - level)
        low = first + rank // (2 * half) * (2 * half)
        middle, high = np.minimum(low + half, end), np.minimum(low + 2 * half, end)
        open_ = np.nonzero(middle < high)[0]
        sides[open_, level] = np.where(rank[open_] & half, 1, -1)
        low, middle, high = (sums[x[open_]] for x in (low, middle, high))
        odds[open_, level] = np.log((high - middle) / (middle - low))
    return sides, odds


class Network:
    """Weights from the neighbours' classes over a hidden layer to the word between them: its class and the halvings of it."""

    def __init__(self, bias: np.ndarray, levels: int, hidden: int = HIDDEN):
        random = np.random.default_rng(5)
        classes = len(bias)
        self.inputs = random.normal(0, 0.1, (2 * REACH, classes + 1, hidden)).astype(np.float32)  # last: no word
        self.shift = np.zeros(hidden, dtype=np.float32)
        self.outputs = random.normal(0, 0.1, (hidden, classes)).astype(np.float32)
        self.bias = bias.astype(np.float32)
        self.halves = np.zeros((classes, levels, hidden), dtype=np.float32)

    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.shift, self.outputs, self.bias, self.halves]

    def load(self, flat: np.ndarray) -> None:
        start = 0
        for part in self.weights():
            part[...] = flat[start : start + part.size].reshape(part.shape)
            start += part.size

    def predict(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(hidden layer, log-probabilities of the classes) for rows of neighbours' classes."""
        hidden = np.tile(self.shift, (len(around), 1))
        for table, column in zip(self.inputs, around.T, strict=True):
            hidden += table.take(column, axis=0)
        np.tanh(hidden, out=hidden)
        scores = self.outputs.T @ hidden.T  # a row per class: sums over classes run along memory
        scores += self.bias[:, None]
        scores -= scores.max(axis=0)
        scores -= np.log(np.exp(scores).sum(axis=0))
        return hidden, scores.T

    def within(self, hidden: np.ndarray, classes: np.ndarray, sides: np.ndarray, odds: np.ndarray) -> np.ndarray:
        """How much speaks for each word's side in each halving of its class; fastest with words sorted by class."""
        seen = np.zeros(sides.shape, dtype=np.float32)
        for one, part in divided_runs(classes, sides):
            np.matmul(hidden[part], self.halves[one].T, out=seen[part])
        return sides * (odds + seen)

    def learn(
        self, around: np.ndarray, classes: np.ndarray, sides: np.ndarray, odds: np.ndarray, squares: list[np.ndarray]
    ) -> None:
        """One step towards the given words, with rates that shrink by ``squares`` of past gradients."""
        order = class_order(classes)
        around, classes, sides, odds = (x.take(order, axis=0) for x in (around, classes, sides, odds))
        hidden, scores = self.predict(around)
        error = np.exp(scores.T, out=scores.T)
        error[classes, np.arange(len(classes))] -= 1
        error /= len(classes)
        wrong = -sides / (1 + np.exp(self.within(hidden, classes, sides, odds))) / np.float32(len(classes))
        back, halves = error.T @ self.outputs.T, np.zeros_like(self.halves)
        for one, part in divided_runs(classes, sides):
            back[part] += wrong[part] @ self.halves[one]
            halves[one] = wrong[part].T @ hidden[part]
        back *= 1 - hidden**2
        inputs = np.zeros_like(self.inputs)
        for table, column in zip(inputs, around.T, strict=True):
            order = class_order(column)
            column = column[order]
            first = np.flatnonzero(np.diff(column, prepend=-1))
            table[column[first]] = np.add.reduceat(back[order], first, axis=0)
        gradients = [inputs, back.sum(axis=0), (error @ hidden).T, error.sum(axis=1), halves]
        for weight, gradient, square in zip(self.weights(), gradients, squares, strict=True):
            square += gradient**2
            weight -= RATE * gradient / np.sqrt(square + 1e-8)


def class_order(classes: np.ndarray) -> np.ndarray:
    """The places of some classes in ascending order; short integers are sorted by counting."""
    return np.argsort(classes.astype(np.int16), kind="stable")


def divided_runs(classes: np.ndarray, sides: np.ndarray) -> list[tuple[int, slice]]:
    """(class, places) of each run of words of one class, leaving out classes of a single word."""
    first = np.flatnonzero(np.diff(classes, prepend=-1))
    end = np.append(first[1:], len(classes))
    kept = sides[first].any(axis=1)
    return [(one, slice(a, b)) for one, a, b in zip(*(x[kept].tolist() for x in (classes[first], first, end)), strict=True)]


def bucket_bits(text_bytes: int) -> int:
    """Twice the text has twice the word buckets, between the two bounds."""
    return min(max((text_bytes // BYTES_PER_BUCKET).bit_length(), BUCKET_BITS), MOST_BUCKET_BITS)


def buckets_of(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The word buckets (a power of two) of a batch of texts and where each text starts and ends in them."""
    hashes, offsets = word_hashes(texts)
    return (hashes >> np.uint64(65 - buckets.bit_length())).astype(np.int64), offsets


def neighbours(classes: np.ndarray, offsets: np.ndarray, none: int) -> tuple[np.ndarray, np.ndarray]:
    """(padded classes, place of each word in them): texts are kept apart by places without a word."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    place = np.arange(len(classes)) + REACH * (text + 1)
    padded = np.full(len(classes) + REACH * len(offsets), none, dtype=np.int64)
    padded[place] = classes
    return padded, place


def words_in_turn(offsets: np.ndarray, turn: int, rounds: int) -> np.ndarray:
    """The words that train the network in one round: by their place in their own text, so that each word is in
    exactly one round however the texts are batched."""
    place = np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))
    return np.flatnonzero(place % rounds == turn)


_AROUND = np.array([*range(-REACH, 0), *range(1, REACH + 1)])


def _added_up(docs: DataFrame, function, size: int) -> np.ndarray:
    """The sums, over all tasks, of the values that ``function`` yields for its batches of texts."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = function(batch.column("text") for batch in batches)
        place = np.nonzero(values)[0]
        yield pa.RecordBatch.from_pydict({"place": pa.array(place, pa.int32()), "value": pa.array(values[place], pa.float64())})

    sums = docs.mapInArrow(summed, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros(size)
    out[sums["place"]] = sums["value"]
    return out


def train(docs: DataFrame, text: str = "text", rounds: int = ROUNDS) -> tuple[Vocabulary, Network]:
    """The vocabulary of all documents and a network trained on all of them."""
    bound_arrow_batches(docs.sparkSession)
    texts = docs.select(F.col(text).alias("text"))
    size = 1 << bucket_bits(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    counts = _added_up(texts, lambda parts: sum((np.bincount(buckets_of(t, size)[0], minlength=size) for t in parts), np.zeros(size)), size)
    words = vocabulary(counts)
    network = Network(words.class_share, words.sides.shape[1])

    for turn in range(rounds):
        sent = docs.sparkSession.sparkContext.broadcast((words, network))

        def steps(parts: Iterator[pa.Array], sent=sent, turn=turn) -> np.ndarray:
            vocabulary_, own = sent.value
            own = _copy(own)
            squares, seen = [np.zeros_like(w) for w in own.weights()], 0
            random = np.random.default_rng(turn)
            for texts_ in parts:
                found, offsets = buckets_of(texts_, size)
                classes = vocabulary_.classes[found]
                padded, place = neighbours(classes, offsets, CLASSES)
                chosen = random.permutation(words_in_turn(offsets, turn, rounds))
                for start in range(0, len(chosen), BATCH):
                    some = chosen[start : start + BATCH]
                    word = found[some]
                    around = padded[place[some, None] + _AROUND]
                    sides, odds = (x.take(word, axis=0) for x in (vocabulary_.sides, vocabulary_.odds))
                    own.learn(around, classes[some], sides, odds, squares)
                seen += len(chosen)
            return np.append(np.concatenate([w.ravel() for w in own.weights()]) * float(seen), seen)

        flat = _added_up(texts, steps, sum(w.size for w in network.weights()) + 1)
        if flat[-1]:
            network.load(flat[:-1] / flat[-1])
    return words, network


def _copy(network: Network) -> Network:
    """A network with the same weights that can learn on its own."""
    own = Network(network.bias, network.halves.shape[1])
    own.load(np.concatenate([w.ravel() for w in network.weights()]))
    return own


def log_likelihoods(texts: pa.Array, words: Vocabulary, network: Network) -> tuple[np.ndarray, np.ndarray]:
    """(number of words, summed conditional log-probability) of each text."""
    found, offsets = buckets_of(texts, len(words.classes))
    classes = words.classes[found]
    padded, place = neighbours(classes, offsets, CLASSES)
    each = np.zeros(len(found))
    for start in range(0, len(found), _CHUNK):
        part = start + class_order(classes[start : start + _CHUNK])
        own, word = classes[part], found[part]
        hidden, scores = network.predict(padded[place[part, None] + _AROUND])
        sides = words.sides.take(word, axis=0)
        within = network.within(hidden, own, sides, words.odds.take(word, axis=0))
        each[part] = scores[np.arange(len(part)), own] - (np.log1p(np.exp(-within)) * (sides != 0)).sum(axis=1)
    sums = np.concatenate([[0.0], np.cumsum(each)])
    return np.diff(offsets), sums[offsets[1:]] - sums[offsets[:-1]]


def score_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``log_likelihood`` and ``mean_log_likelihood`` under a network trained on ``docs``.

    A NULL or blank text has 0 words, a sum of 0 and no mean.  Equal texts get equal scores.  An empty
    table stays empty.  Existing columns of these names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(train(docs, text))

    def scores(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays:
            n, total = log_likelihoods(texts, *sent.value)
            yield pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(total, pa.float64())], ["n", "total"])

    score = F.arrow_udf(scores, "struct<n:long,total:double>")(F.col(text))
    return (
        docs.withColumn("log_likelihood", score)
        .withColumn("n_words", F.col("log_likelihood.n"))
        .withColumn("log_likelihood", F.col("log_likelihood.total"))
        .withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's masked pseudo-likelihood."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_texts(docs).select("doc_id", "n_words", "log_likelihood", "mean_log_likelihood")
