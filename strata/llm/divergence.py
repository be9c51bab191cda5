"""How far the sources of a language diverge in their words.

Every source gives every kept term of its language a smoothed share, in billionths.  The divergence of a source from
another sums a price over all terms that depends only on the two shares, hence on two count levels.  So terms are not
priced one by one: with one indicator column per (source, level), the indicator matrix times its transpose counts,
for every two columns at once, the terms at both levels.  The products are taken over blocks of terms and tiles
of columns; their entries are small whole numbers, so they are exact.  Each entry is then priced once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.frames import bound_arrow_batches, read_table
from strata.session import cut_lineage

COUNTS_SCHEMA = "lang string, source string, term string, n long, docs long"
BLOCK_TERMS = 8192  # terms that one group of rows brings together
PRODUCT_TERMS = 64  # terms of one matrix product: frequent terms seldom share a level, so columns grow with terms
TILE = 4096  # indicator columns on each side of one product

_BYTES = np.arange(256, dtype=np.uint8)
_UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_IN_TERM = _UPPER | ((_BYTES >= ord("a")) & (_BYTES <= ord("z"))) | (_BYTES >= 0x80)
_TERM_BYTE = np.where(_IN_TERM, _BYTES + 32 * _UPPER, ord(" ")).astype(np.uint8)


def _terms(texts: pa.Array) -> pa.Array:
    """The terms of each text: runs of letters and of all characters beyond ASCII, with A-Z lower-cased."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    plain = _TERM_BYTE[np.frombuffer(data or b"", dtype=np.uint8)[ends[0] : ends[-1]]]
    spaced = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends - ends[0]), pa.py_buffer(plain))
    return pc.split_pattern(spaced, " ")


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        lang, source = (pc.fill_null(batch.column(c), "").dictionary_encode() for c in (0, 1))
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        listed = _terms(batch.column(2))
        words = listed.flatten().dictionary_encode()
        size = len(words.dictionary)
        row = np.repeat(np.arange(batch.num_rows), np.diff(listed.offsets.to_numpy()))
        in_text, times = np.unique(row * size + words.indices.to_numpy(), return_counts=True)
        kinds, place = np.unique(group[in_text // size] * size + in_text % size, return_inverse=True)
        empty = pc.equal(words.dictionary, "").to_numpy(zero_copy_only=False)[kinds % size]
        n, docs = np.bincount(place, times, len(kinds)).astype(np.int64), np.bincount(place, minlength=len(kinds))
        seen = np.unique(group)  # every source is listed once more with an empty term, so that none is lost
        group_of = np.concatenate([(kinds // size)[~empty], seen])
        zeros = np.zeros(len(seen), dtype=np.int64)
        term = pa.concat_arrays([words.dictionary.take(pa.array((kinds % size)[~empty])).cast(pa.string()),
                                 pa.array([""] * len(seen), pa.string())])
        yield pa.RecordBatch.from_arrays(
            [lang.dictionary.take(pa.array(group_of // len(source.dictionary))).cast(pa.string()),
             source.dictionary.take(pa.array(group_of % len(source.dictionary))).cast(pa.string()), term,
             pa.array(np.concatenate([n[~empty], zeros])), pa.array(np.concatenate([docs[~empty], zeros]))],
            names=["lang", "source", "term", "n", "docs"],
        )


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs) over (lang, source, text); each source also has a row with an empty term."""
    bound_arrow_batches(docs.sparkSession)
    counts = docs.select("lang", "source", "text").mapInArrow(_count_batches, COUNTS_SCHEMA)
    return counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """The share of a term that occurs ``n`` times, one added for every kept term, in whole billionths and never 0."""
    exact = "decimal(20,0)"
    return F.call_function("div", (n + 1).cast(exact) * F.lit(10**9).cast("decimal(10,0)"), (total + terms).cast(exact)) + 1


def _price(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def divergence_sums(shares: np.ndarray) -> np.ndarray:
    """For every two columns p and q of ``shares`` (terms x sources): the sum over terms of (p - q) ** 2 // q."""
    sources = shares.shape[1]
    sums = np.zeros((sources, sources), dtype=np.int64)
    shares = shares[np.argsort(shares.sum(axis=1), kind="stable")]  # rare terms side by side share their levels
    for first in range(0, len(shares), PRODUCT_TERMS):
        block = shares[first : first + PRODUCT_TERMS]
        levels, column = np.unique(block + (np.arange(sources) << 32), return_inverse=True)
        source, level = levels >> 32, levels & 0xFFFFFFFF
        hot = np.zeros((len(block), len(levels)), dtype=np.float32)
        hot[np.arange(len(block))[:, None], column.reshape(block.shape)] = 1
        for left in range(0, len(levels), TILE):
            for right in range(0, len(levels), TILE):
                joint = hot[:, left : left + TILE].T @ hot[:, right : right + TILE]
                a, b = np.nonzero(joint)
                p, q = level[a + left], level[b + right]
                np.add.at(sums, (source[a + left], source[b + right]), joint[a, b].astype(np.int64) * ((p - q) ** 2 // q))
    return sums


def _block_sums(terms: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """The pair sums over one block of terms; terms that a source lacks have its share for no occurrence."""
    groups = groups.sort_values("source", ignore_index=True)
    names = groups["source"].to_numpy()
    shares = np.tile(groups["rest"].to_numpy(dtype=np.int64), (len(terms), 1))
    at = {name: i for i, name in enumerate(names)}
    for row, listed in enumerate(terms["shares"]):
        for one in listed:
            shares[row, at[one["source"]]] = one["p"]
    sums = divergence_sums(shares)
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    lang = groups["of"].iloc[0]
    return pd.DataFrame({"lang": lang, "source": names[a], "item": names[b], "value": sums[a, b]})


def source_divergence(docs: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank) over (lang, source, text).

    Part ``pair`` ranks the other sources of the language by how far a source diverges from them, part ``term`` the
    ``top`` terms that the source uses more than its language does.  Terms in fewer than ``min_docs`` documents of the
    language are left out.  NULL counts as empty; a source without terms still has its pairs.
    """
    counted = cut_lineage(
        count_terms(docs).groupBy("lang", "term").agg(
            F.sum("docs").alias("docs"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("counts")
        ).where((F.col("term") == "") | (F.col("docs") >= min_docs))
    )
    rows = counted.select("lang", "term", "total", F.inline("counts"))
    langs = counted.groupBy("lang").agg(F.count_if(F.col("term") != "").alias("terms"), F.sum("total").alias("lang_n"))
    groups = rows.groupBy("lang", "source").agg(F.sum("n").alias("source_n")).join(langs, "lang")
    kept = rows.where("term <> ''").join(groups, ["lang", "source"]).select(
        "lang", "source", "term", share(F.col("n"), F.col("source_n"), F.col("terms")).alias("p"),
        share(F.col("total"), F.col("lang_n"), F.col("terms")).alias("q"), "terms",
    )
    blocks = F.ceil(F.col("terms") / BLOCK_TERMS).cast("long")
    in_blocks = kept.groupBy("lang", "term", F.pmod(F.xxhash64("term"), blocks).alias("block")).agg(
        F.collect_list(F.struct("source", "p")).alias("shares")
    )
    rest = F.when(F.col("terms") > 0, share(F.lit(0), F.col("source_n"), F.greatest("terms", F.lit(1)))).otherwise(1)
    per_block = groups.select(
        F.col("lang").alias("of"), F.col("source"), rest.alias("rest"),
        F.explode(F.sequence(F.lit(0), F.greatest(blocks, F.lit(1)) - 1)).alias("part"),
    )
    pairs = (
        in_blocks.groupBy("lang", "block").cogroup(per_block.groupBy("of", "part"))
        .applyInPandas(_block_sums, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    )
    rank = "row_number() over (partition by lang, source order by value desc, item)"
    raised = kept.where("p > q").select("lang", "source", F.col("term").alias("item"), _price(F.col("p"), F.col("q")).alias("value"))
    parts = [
        pairs.withColumn("rank", F.expr(rank)).withColumn("part", F.lit("pair")),
        raised.withColumn("rank", F.expr(rank)).where(F.col("rank") <= top).withColumn("part", F.lit("term")),
    ]
    return parts[0].unionByName(parts[1]).select("lang", "source", "part", "item", "value", "rank")


def audit_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of all documents diverge from each other and from their language, and in which terms."""
    return source_divergence(read_table(spark, data_dir, "documents"))
