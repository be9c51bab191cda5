"""Joining documents whose sets of word n-grams have a high Jaccard similarity.

1. Documents with equal n-gram sets form one class, so copies cost one comparison, not many.
2. MinHash bands name the classes that may be similar.  Bands tie classes to the least one that
   shares the band, and the connected parts of these ties are worked on independently, large ones in
   pairs of cells of bounded size.
3. Within a part, MinHash values are compared a few at a time; a pair is dropped as soon as the
   posterior probability of reaching the threshold falls below a tolerance.  What is left is
   verified on the n-gram sets.

Pairs exist only inside a task; what leaves it is each class's number of links and a tie to
its group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.frames import bound_arrow_batches, read_table, row_hash
from strata.llm.words import gram_hashes, word_hashes
from strata.operators.graph import connected_components
from strata.session import cut_lineage

GRAM = 5
THRESHOLD = 0.8
BANDS, ROWS = 24, 5  # a pair at similarity 0.8 shares no band with probability 0.00007
STEP = 24
TOLERANCE = 1e-6
CELL_CLASSES, CELL_GRAMS = 4096, 1 << 21
_BLOCK = 1 << 16
_SUMMARY = "struct<node:long,grams:int,bands:array<long>>"


def gram_sets(texts: pa.Array, size: int = GRAM) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; a shorter text is one gram, a wordless one has none."""
    hashes, offsets = word_hashes(texts)
    grams = gram_hashes(hashes, size)
    sets = []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        own = grams[start : end - size + 1] if end - start >= size else gram_hashes(hashes[start:end], end - start)
        sets.append(np.unique(own) if end > start else np.zeros(0, np.uint64))
    return sets


@lru_cache(maxsize=1)
def _multipliers() -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(11)
    draw = random.integers(0, 1 << 32, (2, BANDS * ROWS), dtype=np.uint64).astype(np.uint32)
    return draw[0] | np.uint32(1), draw[1]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values of non-empty n-gram sets; sets x values."""
    factors, shifts = _multipliers()
    out = np.empty((len(sets), len(factors)), dtype=np.uint32)
    sizes, first = np.array([len(s) for s in sets], dtype=np.int64), 0
    while first < len(sets):  # blocks of sets that stay in the processor's cache
        last = max(first + 1, first + int(np.searchsorted(np.cumsum(sizes[first : first + _BLOCK]), _BLOCK)))
        values = np.concatenate(sets[first:last])
        values = (values ^ (values >> np.uint64(32))).astype(np.uint32)
        starts = np.cumsum(sizes[first:last]) - sizes[first:last]
        for k, (factor, shift) in enumerate(zip(factors, shifts, strict=True)):
            mixed = values * factor + shift
            out[first:last, k] = np.minimum.reduceat(mixed ^ (mixed >> np.uint32(15)), starts)
        first = last
    return out


def _summaries(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Each text's class (a digest of its n-gram set), number of n-grams and band keys; NULL without words."""
    for texts in arrays:
        sets = gram_sets(texts)
        full = [s for s in sets if len(s)]
        minima = signatures(full).astype(np.uint64).reshape(len(full), BANDS, ROWS)
        keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(full), BANDS))
        for row in range(ROWS):
            keys = (keys ^ minima[:, :, row]) * np.uint64(0x9E3779B97F4A7C15)
            keys = keys ^ (keys >> np.uint64(31))
        rows = iter(keys.view(np.int64))
        out = []
        for s in sets:
            mixed = (s ^ (s >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
            digest = (mixed ^ (mixed >> np.uint64(29))).sum(dtype=np.uint64).astype(np.int64)
            out.append({"node": int(digest), "grams": len(s), "bands": next(rows)} if len(s) else None)
        yield pa.array(out, pa.struct([("node", pa.int64()), ("grams", pa.int32()), ("bands", pa.list_(pa.int64()))]))


@lru_cache(maxsize=64)
def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """The fewest equal values among ``compared`` that keep a pair: with an even prior on the similarity,
    the posterior probability of reaching the threshold is at least the tolerance."""
    below = 0.0  # the posterior is the chance of at most m successes in compared + 1 trials at the threshold
    for matches in range(compared + 1):
        below += math.comb(compared + 1, matches) * threshold**matches * (1 - threshold) ** (compared + 1 - matches)
        if below >= tolerance:
            return matches
    return compared


def likely_pairs(left: np.ndarray, right: np.ndarray, threshold: float, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """The (left, right) rows whose MinHash values, compared step by step, leave the threshold in reach."""
    equal = np.zeros((len(left), len(right)), dtype=np.int16)
    for k in range(STEP):
        equal += left[:, k, None] == right[None, :, k]
    a, b = np.nonzero(equal >= least_matches(STEP, threshold, tolerance))
    matches = equal[a, b].astype(np.int64)
    for start in range(STEP, left.shape[1], STEP):
        end = min(start + STEP, left.shape[1])
        matches += (left[a, start:end] == right[b, start:end]).sum(axis=1)
        keep = matches >= least_matches(end, threshold, tolerance)
        a, b, matches = a[keep], b[keep], matches[keep]
    return a, b


def similar_rows(
    sets: list[np.ndarray], cells: np.ndarray, across: bool = False, threshold: float = THRESHOLD,
    tolerance: float = TOLERANCE,
) -> Iterator[tuple[int, np.ndarray]]:
    """(row, its similar later rows); ``across`` leaves out pairs within one cell."""
    values, sizes = signatures(sets), np.array([len(s) for s in sets])
    names = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.cumsum(sizes) - sizes
    member = np.zeros(int(names.max()) + 1, dtype=np.int32)
    for first in range(0, len(sets), 128):
        a, b = likely_pairs(values[first : first + 128], values[first:], threshold, tolerance)
        a, b = a + first, b + first
        keep = (b > a) & ((cells[a] != cells[b]) | (not across))
        a, b = a[keep], b[keep]
        rows, begin = np.unique(a, return_index=True)
        for row, others in zip(rows.tolist(), np.split(b, begin[1:])):
            own = names[starts[row] : starts[row] + sizes[row]]
            member[own] = 1
            if len(others) * 4 > len(sets):
                shared = np.add.reduceat(member[names], starts)[others]
            else:
                shared = np.array([member[names[starts[o] : starts[o] + sizes[o]]].sum() for o in others.tolist()])
            member[own] = 0
            similar = shared >= threshold * (sizes[row] + sizes[others] - shared) - 1e-9
            if similar.any():
                yield row, others[similar]


def _compare(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
    """Links of the classes of one part, or one pair of cells of it, and a tie of each to its group."""
    part = part.sort_values("node", ignore_index=True)
    nodes, copies = part["node"].to_numpy(), part["copies"].to_numpy()
    links, group = np.zeros(len(part), dtype=np.int64), np.arange(len(part))
    sets = [np.frombuffer(s, dtype=np.uint64) for s in part["grams"]]
    for row, others in similar_rows(sets, part["cell"].to_numpy(), across=key[1] != key[2]):
        links[row] += copies[others].sum()
        links[others] += copies[row]
        joined = np.unique(group[np.append(others, row)])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
    return pd.DataFrame({"node": nodes, "links": links, "hub": nodes[group]})


def _grams(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in arrays:
        yield pa.array([s.tobytes() for s in gram_sets(texts)], pa.binary())


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, class_id, n_links, n_copies): each document's group of near duplicates and its links.

    Documents link when the Jaccard similarity of their sets of five-word runs is 0.8 or more.
    ``class_id`` is the least id that a document reaches over links, ``n_links`` counts the documents it
    links to, ``n_copies`` those among them with an equal set.  NULL ids rank last.  A text without words, NULL included, links
    to nothing and is its own class.  Repeated rows are copies of each other.  An empty table gives no
    rows, and other columns are not looked at.
    """
    bound_arrow_batches(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"))
    summary = F.arrow_udf(_summaries, _SUMMARY)(F.col("text"))
    seen = cut_lineage(
        rows.select("doc_id", row_hash(F.col("text")).alias("text_hash"), summary.alias("s"))
        .select("doc_id", "text_hash", "s.*")
    )
    classes = cut_lineage(
        seen.where(F.col("node").isNotNull()).groupBy("node").agg(
            F.min("doc_id").alias("doc_id"), F.min(F.struct("doc_id", "text_hash")).alias("first"),
            F.count("*").alias("copies"), F.max("grams").alias("grams"), F.min("bands").alias("bands"),
        )
    )
    banded = classes.select("node", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    ties = banded.join(hubs, "band").where("node > hub").select(F.col("node").alias("u"), F.col("hub").alias("v"))
    parts = connected_components(ties).select(F.col("id").alias("node"), F.col("label").alias("part"))

    members = cut_lineage(classes.drop("bands").join(parts, "node"))
    cells = members.groupBy("part").agg(
        F.ceil(F.greatest(F.sum("grams") / CELL_GRAMS, F.count("*") / CELL_CLASSES)).cast("int").alias("cells")
    )
    first = F.struct("doc_id", row_hash(F.col("text")).alias("text_hash"))  # as one value, so that NULL ids match
    texts = rows.select("text", first.alias("first")).join(members.select("node", "part", "copies", "first"), "first")
    dealt = (
        texts.dropDuplicates(["node"]).join(cells, "part")
        .select("node", "part", "copies", F.arrow_udf(_grams, "binary")(F.col("text")).alias("grams"), "cells")
        .withColumn("cell", F.pmod(row_hash(F.col("node")), F.col("cells")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
    )
    compared = cut_lineage(
        dealt.groupBy("part", F.least("cell", "other").alias("a"), F.greatest("cell", "other").alias("b"))
        .applyInPandas(_compare, "node long, links long, hub long")
    )
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    grouped = connected_components(compared.where("node != hub").select(F.col("node").alias("u"), F.col("hub").alias("v")))
    labelled = classes.join(grouped, F.col("node") == F.col("id"), "left").select(
        "node", "copies", "doc_id", F.coalesce("label", "node").alias("label")
    )
    least = labelled.groupBy("label").agg(F.min("doc_id").alias("class_id"))
    answers = (
        labelled.join(least, "label").join(links, "node", "left")
        .select("node", "copies", "class_id", F.coalesce("links", F.lit(0)).alias("links"))
    )
    return seen.join(answers, "node", "left").select(
        "doc_id",
        F.when(F.col("copies").isNotNull(), F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id"),
        F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        F.coalesce(F.col("copies") - 1, F.lit(0)).alias("n_copies"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
