"""Finding passages of a benchmark in documents, also when some of their words were changed.

Passages and text are compared as sequences of words.  A random walk over a sequence steps ahead or
stays at each word by that word's own coin; walks over two sequences that differ by few edits soon meet
again and then see the same words (the CGK embedding, which turns edit distance into Hamming
distance).  Some of the words seen, one from each part of the walk, are the key of a window, and windows of text and
benchmark with equal keys are compared exactly.  This is repeated with new walks until windows within the
edits allowed are found with the recall asked for.

A window is as long as its item.  Items of ``2 * WINDOW_WORDS`` words or more are cut into equal windows, one of
which holds no more than its share of the edits, so recall doesn't fall with an item's length.  Walks start only where
a run of three words is shared: within the edits allowed, such a run always remains.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.frames import bound_arrow_batches, read_table, row_hash
from strata.llm.words import gram_hashes, word_hashes, word_places

SEED_WORDS = 3
MIN_WORDS = 8
EDIT_SHARE = 0.2
WINDOW_WORDS = 16
SAMPLES = 3
RECALL = 0.995
ITEM_BLOCK_BYTES = 8 << 20
_CELLS = 1 << 20
_TRIALS = 1000
_UNUSED = np.uint64(0xFFFFFFFFFFFFFFFF)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def edits_allowed(words: int, share: float = EDIT_SHARE) -> int:
    """The most edits up to ``share`` of the words that still leave a run of ``SEED_WORDS`` words intact."""
    edits = int(words * share)
    while edits and -(-(words - edits) // (edits + 1)) < SEED_WORDS:
        edits -= 1
    return edits


@lru_cache(maxsize=256)
def walks(length: int, turns: int) -> tuple[np.ndarray, np.ndarray]:
    """(coins, sampled steps) of the first ``turns`` walks over windows of ``length`` words, one row each."""
    steps = length * 3 // 2
    edges = np.linspace(0, steps, SAMPLES + 1).astype(int)
    coins = np.random.default_rng((length, 0)).integers(0, 1 << 63, (turns, steps), dtype=np.uint64)
    sampled = edges[:-1] + np.random.default_rng((length, 1)).random((turns, SAMPLES)) * np.diff(edges)
    return coins * np.uint64(2) + np.uint64(1), sampled.astype(np.int64)


def walk_keys(words: np.ndarray, starts: np.ndarray, length: int, turns: int) -> tuple[np.ndarray, np.ndarray]:
    """(keys, used) of the windows of ``length`` words at each start: a row for every walk.

    A key whose words lie within a third of a window is not used, as one common phrase could make it up.

    ``words`` ends with a zero, where walks stay.
    """
    coins, sampled = walks(length, turns)
    at, keys = np.tile(starts, (turns, 1)), np.zeros((turns, len(starts)), dtype=np.uint64)
    spread = np.zeros(at.shape, dtype=np.int64)
    for step in range(sampled.max() + 1):
        here = words[at]
        taken = np.nonzero((sampled == step).any(axis=1))[0]
        mixed = (keys[taken] ^ here[taken]) * _MIX
        keys[taken] = mixed ^ (mixed >> np.uint64(29))
        spread[sampled[:, 0] == step] -= at[sampled[:, 0] == step]
        spread[sampled[:, -1] == step] += at[sampled[:, -1] == step]
        here *= coins[:, step, None]
        at += (here >> np.uint64(63)).view(np.int64)
    return keys, spread >= length // 3


@lru_cache(maxsize=256)
def walks_needed(length: int, edits: int, recall: float = RECALL) -> int:
    """How many walks find windows of ``length`` words after ``edits`` random edits with this recall.

    Measured on ``_TRIALS`` random windows, each followed by other words, as in a text.
    """
    random = np.random.default_rng(length)
    width = 3 * length
    items = np.zeros((_TRIALS, width), dtype=np.uint64)
    items[:, :length] = random.integers(1, 1 << 63, (_TRIALS, length))
    texts = random.integers(1, 1 << 63, (_TRIALS, width), dtype=np.uint64)
    for item, text in zip(items, texts, strict=True):
        words = item[:length].tolist()
        for kind, place, word in zip(random.integers(0, 3, edits), random.random(edits), text[-edits:].tolist()):
            first = int(place * len(words))
            words[first : first + (kind != 0)] = [word] if kind != 1 else []  # insert, drop or change
        text[: len(words)] = words
    items, texts = (np.append(x.ravel(), np.uint64(0)) for x in (items, texts))
    starts, turns = np.arange(_TRIALS) * width, 64
    while True:
        (keys, used), (seen, _) = (walk_keys(words, starts, length, turns) for words in (items, texts))
        enough = np.logical_or.accumulate((keys == seen) & used).mean(axis=1) >= recall
        if enough.any():
            return int(enough.argmax()) + 1
        turns *= 2


def last_rows(items: np.ndarray, texts: np.ndarray, free_start: bool) -> np.ndarray:
    """Word edit distances of whole items (rows) to the parts of their texts that end before each place.

    The parts start at the text's start or, with ``free_start``, wherever it is best.
    """
    places = np.arange(texts.shape[1] + 1, dtype=np.int32)
    row = np.zeros((len(texts), len(places)), dtype=np.int32) if free_start else np.tile(places, (len(texts), 1))
    for done in range(items.shape[1]):
        step = row + 1
        np.minimum(step[:, 1:], row[:, :-1] + (texts != items[:, done, None]), out=step[:, 1:])
        row = np.minimum.accumulate(step - places, axis=1) + places
    return row


def align(items: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(edits, start, end) of the part of each text closest to its item, by word edit distance."""
    rows = last_rows(items, texts, True)
    ends = rows.argmin(axis=1)
    edits = rows[np.arange(len(rows)), ends]
    back = ends[:, None] - 1 - np.arange(texts.shape[1])
    turned = np.where(back >= 0, np.take_along_axis(texts, np.maximum(back, 0), axis=1), np.uint64(0))
    return edits, ends - last_rows(items[:, ::-1], turned, False).argmin(axis=1), ends


def matches(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place in ``keys``, place in the sorted ``table``) of all equal pairs."""
    first = np.searchsorted(table, keys, "left")
    own = np.nonzero(table[np.minimum(first, len(table) - 1)] == keys)[0]
    first = first[own]
    count = np.searchsorted(table, keys[own], "right") - first
    return np.repeat(own, count), np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())


class Windows:
    """The benchmark's windows of one length: their runs of three words, and their keys for every walk."""

    def __init__(self, words: np.ndarray, starts: np.ndarray, length: int, share: float):
        self.length, self.edits = length, edits_allowed(length, share)
        inside = np.arange(length - SEED_WORDS + 1)
        grams = gram_hashes(words, SEED_WORDS)[starts[:, None] + inside].ravel()
        self.grams, place = np.unique(grams, return_inverse=True)
        self.least, self.most = np.full(len(self.grams), length), np.zeros(len(self.grams), dtype=np.int64)
        np.minimum.at(self.least, place, np.tile(inside, len(starts)))
        np.maximum.at(self.most, place, np.tile(inside, len(starts)))
        keys, used = walk_keys(words, starts, length, walks_needed(length, self.edits))
        keys[~used] = _UNUSED
        order = np.argsort(keys, axis=1, kind="stable")
        self.keys, self.places = np.take_along_axis(keys, order, axis=1), starts[order].astype(np.int32)

    def starts(self, grams: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
        """Where in a batch of ``size`` words a window may start, given its runs of three words and their places."""
        known = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        hit = self.grams[known] == grams
        known, places = known[hit], places[hit]
        opened = np.bincount(np.maximum(places - self.most[known] - self.edits, 0), minlength=size + 1)
        closed = np.bincount(np.clip(places - self.least[known] + self.edits + 1, 0, size), minlength=size + 1)
        return np.nonzero(np.cumsum(opened[:size] - closed[:size]) > 0)[0]


class PassageIndex:
    """Benchmark items ready to be found in batches of texts.  Equal items are sought once."""

    def __init__(self, ids: pa.Array, texts: pa.Array, share: float = EDIT_SHARE, min_words: int = MIN_WORDS):
        hashes, offsets = word_hashes(texts)
        same: dict[bytes, list[int]] = {}
        for row in np.nonzero(np.diff(offsets))[0].tolist():
            same.setdefault(hashes[offsets[row] : offsets[row + 1]].tobytes(), []).append(row)
        self.ids, self.rows = ids, list(same.values())
        items = [np.frombuffer(words, dtype=np.uint64) for words in same]
        self.sizes = np.array([len(x) for x in items], dtype=np.int64)
        self.first = np.concatenate([[0], np.cumsum(self.sizes + 1)])
        self.words = np.concatenate([*(np.append(x, np.uint64(0)) for x in items), np.zeros(SEED_WORDS, np.uint64)])
        self.edits = np.array([edits_allowed(n, share) for n in self.sizes], dtype=np.int64)

        self.short = {}
        for size in np.unique(self.sizes[self.sizes < min_words]).tolist():
            own = np.nonzero(self.sizes == size)[0]
            keys = gram_hashes(self.words, size)[self.first[own]]
            self.short[size] = (np.sort(keys), own[np.argsort(keys, kind="stable")])
        starts: dict[int, list[int]] = {}
        for item in np.nonzero(self.sizes >= min_words)[0].tolist():
            size = int(self.sizes[item])
            parts = 1 if size < 2 * WINDOW_WORDS else size // WINDOW_WORDS
            starts.setdefault(size // parts, []).extend(int(self.first[item]) + part * size // parts for part in range(parts))
        self.windows = [Windows(self.words, np.array(own), length, share) for length, own in sorted(starts.items())]
        self.seeds = np.zeros(1 << 20, dtype=bool)
        for windows in self.windows:
            self.seeds[(windows.grams >> np.uint64(44)).astype(np.int64)] = True

    def candidates(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(items, places where each would start) for all windows with equal keys, the places rounded down to its edits."""
        grams, span = gram_hashes(words, SEED_WORDS), len(words) + len(self.words)
        places = np.nonzero(self.seeds[(grams >> np.uint64(44)).astype(np.int64)])[0]
        found = np.zeros(0, dtype=np.int64)
        for windows in self.windows:
            starts = windows.starts(grams[places], places, len(words) - 1)
            turns = len(windows.keys)
            for some in np.array_split(starts, -(-len(starts) * turns // _CELLS)) if len(starts) else []:
                walked = zip(windows.keys, windows.places, *walk_keys(words, some, windows.length, turns), strict=True)
                for keys, own, seen, _ in walked:
                    text, window = matches(keys, seen)
                    if len(text):
                        items = np.searchsorted(self.first, own[window], "right") - 1
                        begin = some[text] - (own[window] - self.first[items]) + len(self.words)  # never negative
                        step = self.edits[items] + 1
                        found = np.union1d(found, items * span + begin // step * step)
        return found // span, found % span - len(self.words)

    def find(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Rows of (text, item, first word, end word, edits), one for every passage in a batch of texts."""
        found = [np.zeros((0, 5), dtype=np.int64)]
        if not len(hashes):
            return found[0]
        text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        for size, (keys, own) in self.short.items():
            grams = gram_hashes(hashes, size)
            place, item = matches(keys, grams)
            text = text_of[place]
            whole = (offsets[text + 1] - offsets[text] == size) | (size >= SEED_WORDS)
            good = whole & (place + size <= offsets[text + 1])
            first = (place - offsets[text])[good]
            found.append(np.stack([text[good], own[item[good]], first, first + size, np.zeros_like(first)], axis=1))

        words = np.append(hashes, np.uint64(0))
        items, begins = self.candidates(words)
        for size in np.unique(self.sizes[items]).tolist():
            own = np.nonzero(self.sizes[items] == size)[0]
            edits = int(self.edits[items[own[0]]])
            width = size + 4 * edits
            for part in np.array_split(own, -(-len(own) * width // _CELLS)):
                item, low = items[part], begins[part] - edits
                text = text_of[np.clip(low + edits + size // 2, 0, len(hashes) - 1)]
                places = low[:, None] + np.arange(width)
                inside = (places >= offsets[text, None]) & (places < offsets[text + 1, None])
                around = np.where(inside, words[np.clip(places, 0, len(hashes))], np.uint64(0))
                cost, start, end = align(self.words[self.first[item][:, None] + np.arange(size)], around)
                rows = np.stack([text, item, low + start - offsets[text], low + end - offsets[text], cost], axis=1)
                found.append(rows[cost <= edits])
        return np.unique(np.concatenate(found), axis=0)


def find_passages(
    docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text: str = "text",
    edit_share: float = EDIT_SHARE, min_words: int = MIN_WORDS,
) -> DataFrame:
    """(doc_id, item_id, start, end, edits): where documents hold an item, in code points, end exclusive.

    ``items`` has ``item_id`` and ``text``.  Up to ``edit_share`` of an item's words may be inserted,
    dropped or changed.  Items under ``min_words`` words are found word for word only, those under
    ``SEED_WORDS`` words only as a document's whole text, as chance puts them anywhere.  NULL and blank items are
    never found.  NULL and empty documents hold nothing; repeated rows each give theirs; other columns
    are not looked at.  Items are sent to the tasks in blocks of bounded size.
    """
    bound_arrow_batches(docs.sparkSession)
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"))
    usable = items.where(F.col("text").isNotNull()).select("item_id", "text")
    size = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // ITEM_BLOCK_BYTES))
    kinds = {"doc_id": rows.schema["doc_id"].dataType, "item_id": usable.schema["item_id"].dataType}
    schema = f"doc_id {kinds['doc_id'].simpleString()}, item_id {kinds['item_id'].simpleString()}, start int, end int, edits int"
    found = None
    for block in range(blocks):
        own = usable.where(F.pmod(row_hash("text"), F.lit(blocks)) == block).toArrow()
        ids, texts = (own.column(name).combine_chunks() for name in ("item_id", "text"))
        sent = spark.sparkContext.broadcast(PassageIndex(ids, texts, edit_share, min_words))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = sent.value.find(*word_hashes(batch.column("text")))
                rows, own = np.unique(hits[:, 0], return_inverse=True)
                _, offsets, starts, ends = word_places(batch.column("text").take(pa.array(rows)))
                start, end = starts[offsets[own] + hits[:, 2]], ends[offsets[own] + hits[:, 3] - 1]
                same = [sent.value.rows[item] for item in hits[:, 1].tolist()]
                each = np.repeat(np.arange(len(hits)), [len(x) for x in same])
                item_rows = pa.array([row for x in same for row in x], pa.int64())
                found_ids = [batch.column("doc_id").take(pa.array(hits[each, 0])), sent.value.ids.take(item_rows)]
                places = [pa.array(x[each].astype(np.int32)) for x in (start, end, hits[:, 4])]
                yield pa.RecordBatch.from_arrays([*found_ids, *places], ["doc_id", "item_id", "start", "end", "edits"])

        part = rows.mapInArrow(search, schema)
        found = part if found is None else found.unionAll(part)
    return found


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place where a document holds a benchmark item."""
    return find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
