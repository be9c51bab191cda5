"""Packing token sequences into padded batches with little padding.

Texts longer than the model's window are cut into windows.  The histogram of sequence lengths
(at most one row per length up to the window) is enough to choose the length buckets exactly:
dynamic programming over it finds the bucket boundaries with the least padding overall.  Within
a bucket, sequences are numbered and cut into batches that fill the token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.frames import bound_arrow_batches, number_rows, read_table
from strata.llm.token_counts import token_counter, tokenizer_path
from strata.session import cut_lineage

WINDOW = 2048
BUCKETS = 16
TOKEN_BUDGET = 32768


def bucket_bounds(counts: dict[int, int], buckets: int) -> list[int]:
    """Padded lengths of at most ``buckets`` buckets that minimise padding over a length histogram."""
    lengths = np.array(sorted(n for n, c in counts.items() if c > 0 and n > 0), dtype=np.int64)
    if not len(lengths):
        return []
    count = np.array([counts[int(n)] for n in lengths], dtype=np.int64)
    rows, tokens = (np.concatenate([[0], np.cumsum(x)]) for x in (count, count * lengths))
    size = len(lengths)
    best = np.full(size + 1, np.inf)
    best[0] = 0
    choice = []
    for _ in range(min(buckets, size)):
        step, cut = np.full(size + 1, np.inf), np.zeros(size + 1, dtype=np.int64)
        for end in range(1, size + 1):
            padding = best[:end] + lengths[end - 1] * (rows[end] - rows[:end]) - (tokens[end] - tokens[:end])
            cut[end] = int(np.argmin(padding))
            step[end] = padding[cut[end]]
        best = step
        choice.append(cut)
    bounds, end = [], size
    for cut in reversed(choice):
        bounds.append(int(lengths[end - 1]))
        end = int(cut[end])
    return bounds[::-1]


def pack_sequences(
    docs: DataFrame, length: Column, id_column: str = "doc_id",
    window: int = WINDOW, buckets: int = BUCKETS, token_budget: int = TOKEN_BUDGET,
) -> DataFrame:
    """(doc_id, part, start, n_tokens, padded_length, batch, place): where each part of a document goes.

    ``part`` counts a document's windows from 0 and ``start`` is the part's first token.  Batches
    are numbered within their bucket, named by ``padded_length``, and hold up to ``token_budget``
    padded tokens (a budget below one window still gives one sequence a batch).  A document without
    tokens (NULL or empty text) is one part of 0 tokens in no batch.  Repeated rows are packed as
    often as they occur; an empty table gives no rows.  Other columns are left out.
    """
    tokens = F.coalesce(length, F.lit(0)).cast("long")
    lengths = docs.select(F.col(id_column).alias("doc_id"), tokens.alias("tokens"))
    parts = cut_lineage(
        lengths.select(
            "doc_id", "tokens",
            F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("tokens") / window) - 1, F.lit(0)))).alias("part"),
        ).select(
            "doc_id", F.col("part").cast("int").alias("part"), (F.col("part") * window).cast("long").alias("start"),
            F.least(F.col("tokens") - F.col("part") * window, F.lit(window)).cast("int").alias("n_tokens"),
        )
    )
    histogram = {r["n_tokens"]: r["count"] for r in parts.groupBy("n_tokens").count().collect()}  # a row per length
    bounds = bucket_bounds(histogram, buckets)
    padded = F.coalesce(
        F.lit(None).cast("int"),
        *[F.when((F.col("n_tokens") > 0) & (F.col("n_tokens") <= b), F.lit(b)) for b in bounds],
    )
    placed = number_rows(
        parts.withColumn("padded_length", padded), "padded_length", ["doc_id", "part", "n_tokens"], "position"
    )
    rows = F.greatest(F.floor(F.lit(token_budget) / F.col("padded_length")), F.lit(1))
    return placed.select(
        "doc_id", "part", "start", "n_tokens", "padded_length",
        F.floor(F.col("position") / rows).cast("long").alias("batch"),
        F.when(F.col("padded_length").isNotNull(), F.pmod(F.col("position"), rows)).cast("int").alias("place"),
    )


def pack_texts(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``pack_sequences`` by the token counts of a tokenizer file."""
    bound_arrow_batches(docs.sparkSession)
    return pack_sequences(docs, token_counter(path)(F.col(text)))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's windows with their length bucket, batch and place in it."""
    return pack_texts(read_table(spark, data_dir, "documents"), tokenizer_path())
