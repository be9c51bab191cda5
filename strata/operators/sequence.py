"""The next row of the same key in time order, without sorting a whole key in one task.

A window over ``partitionBy(key)`` puts every row of a key in one task, so a key holding a
large share of the data becomes one huge task.  Here rows are windowed within (key, time
bucket) instead; the last row of each bucket takes the first row of the key's next non-empty
bucket, found by a window over per-bucket summaries whose number per key is bounded by the
key's time span, not by its row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 3600


def with_next(
    df: DataFrame, key: str, order: Sequence[str], values: Sequence[str], bucket_seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """Adds ``next_<v>`` for every value column and ``has_next``.

    ``order[0]`` must be a non-NULL timestamp; the remaining order columns break ties and
    should make the order total.
    """
    order, values = list(order), list(values)
    bucket = F.floor(F.unix_micros(F.col(order[0])) / F.lit(bucket_seconds * 1_000_000)).cast("bigint")
    rows = df.withColumn("_bk", bucket)
    within = Window.partitionBy(key, "_bk").orderBy(*order)
    rows = rows.select(
        "*", *[F.lead(v).over(within).alias(f"_n_{v}") for v in values], F.lead(F.lit(1)).over(within).alias("_in")
    )
    firsts = rows.groupBy(key, "_bk").agg(
        F.min(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                       *[F.col(v).alias(f"_v{i}") for i, v in enumerate(values)])).alias("_first")
    )
    across = Window.partitionBy(key).orderBy("_bk")
    next_first = firsts.select(key, "_bk", F.lead("_first").over(across).alias("_nf"))
    inner = rows.where(F.col("_in").isNotNull()).select(
        *df.columns, *[F.col(f"_n_{v}").alias(f"next_{v}") for v in values], F.lit(True).alias("has_next")
    )
    edge = rows.where(F.col("_in").isNull()).join(next_first, [key, "_bk"], "left").select(
        *df.columns, *[F.col("_nf")[f"_v{i}"].alias(f"next_{v}") for i, v in enumerate(values)],
        F.col("_nf").isNotNull().alias("has_next"),
    )
    return inner.unionByName(edge)
