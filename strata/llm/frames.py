"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ARROW_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def bound_arrow_batches(spark: SparkSession) -> None:
    """Cut the batches sent to Python by bytes, so that many long texts never share one batch."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BYTES))


def free_name(df: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that ``df`` doesn't have (names compare without case)."""
    taken = {c.lower() for c in df.columns}
    name = f"__{base}"
    while name.lower() in taken:
        name += "_"
    return name


def row_hash(*columns: Column) -> Column:
    """A stable 64-bit hash of some columns, the same on every attempt of a task."""
    return F.xxhash64(*columns)


def number_rows(df: DataFrame, group: str, order: list[str], name: str, runs: int = 1024) -> DataFrame:
    """Add ``name``: gapless positions from 0 within each value of ``group``.

    A group may hold most of the table, so it is never brought together: its rows are dealt by
    a hash of ``order`` into ``runs`` runs, numbered within each run, and moved up by the sizes
    of the runs before.  The run sizes are at most (number of groups) x ``runs`` small rows; callers
    pass a ``group`` with few values.  Rows equal in ``order`` share a run and are interchangeable.
    """
    from pyspark.sql import Window

    run, count, offset = (free_name(df, x) for x in ("run", "count", "offset"))
    key, key_run = free_name(df, "group_key"), free_name(df, "run_key")
    dealt = df.withColumn(run, F.pmod(row_hash(*[F.col(c) for c in order]), F.lit(runs)).cast("int"))
    before = Window.partitionBy(key).orderBy(key_run).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy(F.col(group).alias(key), F.col(run).alias(key_run)).agg(F.count("*").alias(count))
        .select(key, key_run, F.coalesce(F.sum(count).over(before), F.lit(0)).alias(offset))
    )
    within = F.row_number().over(Window.partitionBy(group, run).orderBy(*order)) - 1
    return (
        dealt.withColumn(name, within)
        .join(F.broadcast(offsets), F.col(group).eqNullSafe(F.col(key)) & (F.col(run) == F.col(key_run)), "left")
        .withColumn(name, (F.col(name) + F.col(offset)).cast("long"))
        .drop(run, key, key_run, offset)
    )
