"""How text filters interact: what each one removes, at every place in every order.

Every document falls into one cell by the set of filters it fails, so a part of the corpus is at most
``2 ** filters`` counts.  A walk over all sets of active filters toggles one filter at a time (Gray code).  For each
cell it keeps how many active filters its documents fail; only cells whose counter reaches or leaves zero change the
running number of survivors.  The survivors of all sets are stored, and every step of every order is a difference of two.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.frames import read_table

SPACES = r"\x20\x09-\x0D"
MEASURES = ("n", "good", "toxic")
AUDIT_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: Column) -> dict[str, Column]:
    """Filters on one text: too short (A), repetitive (B), shouting (C), holding code-like marks (D)."""
    words = F.filter(F.split(text, f"[{SPACES}]+"), lambda w: w != "")
    return {
        "A": F.size(words) < 200,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 50,
        "C": F.regexp_count(text, F.lit("[A-Z]")).cast("long") * 100 > F.char_length(text).cast("long") * 2,
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_cells(docs: DataFrame, flags: DataFrame, failures: Mapping[str, Column], copies: str) -> DataFrame:
    """(part, cells): the counts of every set of failed filters, one bit per filter in the order of names.

    ``docs`` has doc_id, part and text, ``flags`` at most one row of doc_id, good and toxic per id.  ``copies`` names one
    more filter, failed by every document whose text a smaller doc_id has, in whatever part.  Rows that share an id
    aren't copies of each other; rows without an id are copies of nothing.  Texts stay where they are read: only their
    digests and failed filters move.  Copies are counted per text before they meet, so a text may make up most of the corpus.
    """
    names = sorted([*failures, copies])
    mask = sum((F.when(test, 1 << names.index(name)).otherwise(0) for name, test in failures.items()), F.lit(0))
    digest = F.unhex(F.sha2(F.col("text").cast("binary"), 256))
    judged = docs.select("doc_id", "part", digest.alias("digest"), mask.alias("mask"))
    ids = judged.join(flags, "doc_id", "left").groupBy("doc_id", "part", "digest", "mask").agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    sums = [F.sum(m).alias(m) for m in MEASURES]
    texts = ids.groupBy("digest", "part", "mask", F.col("doc_id").isNull().alias("unnamed")).agg(
        *sums, F.min(F.struct("doc_id", *MEASURES)).alias("first")
    ).withColumn("least", F.expr("min(first.doc_id) over (partition by digest)"))
    firsts = {
        m: F.when(F.col("unnamed"), F.col(m)).when(F.col("first.doc_id") == F.col("least"), F.col(f"first.{m}")).otherwise(0)
        for m in MEASURES
    }
    split = F.array(
        F.struct("mask", *[c.alias(m) for m, c in firsts.items()]),
        F.struct((F.col("mask") + (1 << names.index(copies))).alias("mask"),
                 *[(F.col(m) - c).alias(m) for m, c in firsts.items()]),
    )
    cells = texts.select("part", F.inline(split)).groupBy("part", "mask").agg(*sums)
    return cells.groupBy("part").agg(F.collect_list(F.struct("mask", *MEASURES)).alias("cells"))


def survivors(cells: np.ndarray) -> np.ndarray:
    """Documents left under every set of active filters.

    ``cells[..., failed, :]`` counts the documents that fail exactly the filters in ``failed``; the result is indexed
    by the set of active filters instead.
    """
    size = cells.shape[-2]
    failed, counter = np.arange(size), np.zeros(size, dtype=int)
    states, running, active = np.empty_like(cells), cells.sum(axis=-2), 0
    states[..., 0, :] = running
    for step in range(1, size):
        toggled = step & -step  # the one filter in which this Gray code differs from the last
        hit, active = (failed & toggled) > 0, active ^ toggled
        if active & toggled:
            running = running - cells[..., hit & (counter == 0), :].sum(axis=-2)
            counter[hit] += 1
        else:
            counter[hit] -= 1
            running = running + cells[..., hit & (counter == 0), :].sum(axis=-2)
        states[..., active, :] = running
    return states


def _steps(names: str) -> pd.DataFrame:
    """Every step of every order of the filters, with the sets active before and after it."""
    rows = []
    for order in permutations(range(len(names))):
        active = 0
        for step, f in enumerate(order, 1):
            rows.append(("".join(names[i] for i in order), step, f, active, active | 1 << f))
            active |= 1 << f
    return pd.DataFrame(rows, columns=["filter_order", "step", "filter", "before", "after"])


def audit_filters(cells: DataFrame, names: str) -> DataFrame:
    """What every filter removes at every step of every order, per part of ``failure_cells``; zeros included."""
    steps, size = _steps(names), 1 << len(names)
    which, before, after = (steps[c].to_numpy() for c in ("filter", "before", "after"))

    def audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, listed in zip(batch["part"], batch["cells"]):
                counts = np.zeros((size, len(MEASURES)), dtype=np.int64)
                for cell in listed:
                    counts[cell["mask"]] = [cell[m] for m in MEASURES]
                left = survivors(counts)
                removed = left[before] - left[after]
                bits = 1 << np.arange(len(names))
                failing = np.array([counts[(np.arange(size) & bit) > 0, 0].sum() for bit in bits])
                shapley = np.array([removed[which == f, 0].sum() for f in range(len(names))])
                yield pd.DataFrame({
                    "part": part, "filter_order": steps["filter_order"], "step": steps["step"],
                    "kept": left[after, 0], "removed": removed[:, 0], "redundant": failing[which] - removed[:, 0],
                    "unique_fails": counts[bits, 0][which], "good_lost": removed[:, 1], "toxic_lost": removed[:, 2],
                    "shapley": shapley[which],
                })

    return cells.mapInPandas(audit, AUDIT_SCHEMA)


def audit_document_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five text filters over all documents, per source: what each removes, repeats or alone catches.

    Good and toxic documents are those labelled so; NULL texts count as empty, NULL sources as an empty name.
    """
    flags = read_table(spark, data_dir, "labels").where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text")
    )
    return audit_filters(failure_cells(docs, flags, text_failures(F.col("text")), "E"), "ABCDE")
