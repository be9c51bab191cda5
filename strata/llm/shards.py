"""Sharding a corpus into contiguous, size-balanced shards without parting equal texts.

Rows are pooled by a hash of their group into a bounded number of bins, so a group always stays
whole and only the bins' sizes reach the driver, however large the corpus.  Over the bins in a
fixed order (heaviest first), a binary search finds the smallest shard capacity for which
filling shards greedily needs no more shards than asked; the cuts then keep within that capacity
and lie as near to even shares as it allows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.frames import free_name, number_rows, read_table, row_hash
from strata.session import cut_lineage

BINS = 1 << 16


def _fill(prefix: np.ndarray, start: int, capacity: int) -> int:
    """The furthest cut for a shard that starts at ``start`` and holds at most ``capacity``."""
    return int(np.searchsorted(prefix, prefix[start] + capacity, side="right")) - 1


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least capacity with which ``shards`` contiguous shards hold all groups, each group whole."""
    if not len(sizes):
        return 0
    prefix = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    low, high = max(int(max(sizes)), -(-int(prefix[-1]) // shards)), int(prefix[-1])
    while low < high:
        capacity, at = (low + high) // 2, 0
        for _ in range(shards):
            at = _fill(prefix, at, capacity)
        low, high = (low, capacity) if at == len(sizes) else (capacity + 1, high)
    return low


def contiguous_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """Where each shard ends in the list of group sizes; no shard exceeds the smallest capacity."""
    capacity = smallest_capacity(sizes, shards)
    prefix = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    least = [len(sizes)]  # least[k]: the earliest start from which k shards hold all the rest
    for _ in range(shards):
        least.append(int(np.searchsorted(prefix, prefix[least[-1]] - capacity, side="left")))
    cuts, at = [], 0
    for left in range(shards, 0, -1):
        even = prefix[at] + (prefix[-1] - prefix[at]) / left
        near = int(np.searchsorted(prefix, even))
        near -= near > at + 1 and even - prefix[near - 1] < prefix[min(near, len(sizes))] - even
        at = min(max(near, least[left - 1], at), _fill(prefix, at, capacity))
        cuts.append(at)
    return cuts


def assign_shards(df: DataFrame, shards: int, size: str, group: str, bins: int = BINS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1): near-equal sums of ``size``, equal ``group`` values together.

    NULL groups count as one group and NULL sizes as 0.  A group larger than an even share gets a
    shard of its own.  An empty table stays empty; an existing column ``shard`` is replaced.
    """
    spark = df.sparkSession
    bin_ = free_name(df, "bin")
    binned = df.withColumn(bin_, F.pmod(row_hash(F.col(group)), F.lit(bins)).cast("int"))
    sizes = (
        binned.groupBy(bin_).agg(F.sum(F.coalesce(F.col(size), F.lit(0))).cast("long").alias("total"))
        .toPandas().sort_values(["total", bin_], ascending=[False, True], ignore_index=True)
    )
    ends = contiguous_cuts(sizes["total"].to_numpy(dtype=np.int64), shards)
    shard = np.minimum(np.searchsorted(ends, np.arange(len(sizes)), side="right"), shards - 1)
    key = free_name(binned, "bin_key")
    placed = pd.DataFrame({key: sizes[bin_].astype("int32"), "shard": shard.astype("int32")})
    lookup = spark.createDataFrame(placed, f"`{key}` int, shard int")  # at most ``bins`` rows
    return binned.drop("shard").join(F.broadcast(lookup), F.col(bin_) == F.col(key)).drop(bin_, key)


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Every document with its shard and its gapless position there; copies of a text share a shard."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = cut_lineage(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            row_hash(text).alias("text_hash"),
        )
    )
    placed = number_rows(assign_shards(rows, shards, "size", "text_hash"), "shard", ["doc_id", "text_hash"], "slot")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
