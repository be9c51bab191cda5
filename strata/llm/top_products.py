"""Exact search for the vectors with the highest inner products.

Vectors are processed by descending length.  All are rotated by the singular vectors of the whole
set, which gathers most of their length in the leading components, so the product over those
components plus a Cauchy-Schwarz bound on the rest soon shows that a pair cannot reach the
query's current top k.  What remains gets its exact product.  Queries come in blocks of bounded size,
each sent to every part of the vectors; parts return only their own top k.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.frames import read_table, row_hash
from strata.session import cut_lineage

QUERY_BLOCK = 8192
PRODUCTS = 1 << 21  # scores that a worker holds at once, 16 MB for each of its matrices
SEEDS = 1024
LEADING_SHARE = 0.25
_FOUND = "query_id long, vec_id long, score long"


def as_matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


def best_pairs(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k highest scores of each query, ties to the smaller vec_id."""
    found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return found[found.groupby("query_id").cumcount() < k]


@dataclass
class QueryBlock:
    """A block of queries that keeps each one's best candidates while batches of vectors pass by."""

    ids: np.ndarray
    vectors: np.ndarray
    rotation: np.ndarray
    k: int
    floor: np.ndarray | None = None  # per query: a score that k candidates are known to reach

    def __post_init__(self):
        self.lead = max(1, int(self.vectors.shape[1] * LEADING_SHARE))
        self.rotated = self.vectors @ self.rotation
        self.length = np.linalg.norm(self.vectors, axis=1)
        self.rest = np.linalg.norm(self.rotated[:, self.lead:], axis=1)
        if self.floor is None:
            self.floor = np.full(len(self.ids), -np.inf)

    def search(self, batches: Iterator[pd.DataFrame]) -> pd.DataFrame:
        """The block's best pairs among vectors that arrive by descending length."""
        best = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        height = max(PRODUCTS // max(len(self.ids), 1), 1)
        for batch in (whole[i : i + height] for whole in batches for i in range(0, len(whole), height)):
            vectors = as_matrix(batch["vector"], self.vectors.shape[1])
            slack = 1e-6 * (1 + self.length.max(initial=0) * np.linalg.norm(vectors, axis=1).max(initial=0))
            if (self.length * np.linalg.norm(vectors, axis=1).max(initial=0) + slack < self.floor).all():
                break  # all later vectors are shorter still
            ids = batch["vec_id"].to_numpy()
            rotated = vectors @ self.rotation
            bound = self.rotated[:, : self.lead] @ rotated[:, : self.lead].T
            bound += np.outer(self.rest, np.linalg.norm(rotated[:, self.lead:], axis=1))
            possible = (bound + slack >= self.floor[:, None]) & (self.ids[:, None] != ids[None, :])
            queries, columns = possible.any(axis=1), possible.any(axis=0)
            scores = np.full(possible.shape, -np.inf)
            scores[np.ix_(queries, columns)] = self.vectors[queries] @ vectors[columns].T  # whole numbers: exact
            scores[~possible] = -np.inf
            if scores.shape[1] > self.k:
                least = np.partition(scores, -self.k, axis=1)[:, -self.k]
                self.floor = np.maximum(self.floor, least)
            rows, cols = np.nonzero((scores >= self.floor[:, None]) & (scores > -np.inf))
            new = pd.DataFrame(
                {"query_id": self.ids[rows], "vec_id": ids[cols], "score": scores[rows, cols].astype(np.int64)}
            )
            best = best_pairs(pd.concat([best, new]), self.k)
        return best


def _second_moments(vectors: DataFrame, width: int) -> np.ndarray:
    """The sum of outer products of all vectors, added up by Spark."""

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            matrix = as_matrix(batch["vector"], width)
            total += matrix.T @ matrix
        row, col = np.indices(total.shape)
        yield pd.DataFrame({"row": row.ravel(), "col": col.ravel(), "value": total.ravel()})

    parts = vectors.select("vector").mapInPandas(moments, "row int, col int, value double")
    sums = parts.groupBy("row", "col").agg(F.sum("value").alias("value")).toPandas()  # width x width values
    out = np.zeros((width, width))
    out[sums["row"], sums["col"]] = sums["value"]
    return out


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, query_block: int = QUERY_BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query vector the k others with the highest inner product.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; ``is_query`` picks the queries.
    Ties go to the smaller vec_id.  NULL ids, NULL vectors and vectors with NULL components take no part;
    shorter vectors count as filled up with zeros; of rows that share an id, the smallest vector counts.
    With fewer than k others, all are listed.
    """
    spark = vectors.sparkSession
    usable = vectors.where(F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    ready = cut_lineage(
        usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("vector").alias("vector"))
        .withColumn("length", F.sqrt(squares))
    )
    queries = ready.where(is_query)
    width = ready.agg(F.max(F.size("vector"))).first()[0] or 0
    n_blocks = -(-queries.count() // query_block)
    if not width or not n_blocks:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    _, singular = np.linalg.eigh(_second_moments(ready, width))
    rotation = singular[:, ::-1]
    seeds = ready.orderBy(F.desc("length"), "vec_id").limit(SEEDS).toPandas()
    by_length = ready.sortWithinPartitions(F.desc("length")).select("vec_id", "vector")
    found = []
    for block in range(n_blocks):
        own = queries.where(F.pmod(row_hash(F.col("vec_id")), F.lit(n_blocks)) == block).toPandas()
        ids, matrix = own["vec_id"].to_numpy(), as_matrix(own["vector"], width)
        first = QueryBlock(ids, matrix, rotation, k)
        first.search(iter([seeds]))
        sent = spark.sparkContext.broadcast((ids, matrix, rotation, k, first.floor))

        def search(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            yield QueryBlock(*sent.value).search(batches)

        pairs = by_length.mapInPandas(search, _FOUND)
        found.append(pairs if n_blocks == 1 else cut_lineage(pairs))
    merged = found[0]
    for pairs in found[1:]:
        merged = merged.unionAll(pairs)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, data_dir: str, every: int = 50, scale: int = 256) -> DataFrame:
    """The five best matches of every 50th embedding, over components scaled to whole numbers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    vectors = read_table(spark, data_dir, "embeddings").where(finite).select("vec_id", whole.alias("vector"))
    return top_inner_products(vectors, F.col("vec_id") % every == 0)
