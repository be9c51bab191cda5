"""Streaming de-duplication of re-delivered events, append-only.

Each micro-batch keeps the first arrival of every distinct event it holds, removes events
already emitted by earlier batches (a NULL-safe anti-join on all contract columns against the
output rows of the days the batch holds — a re-delivered event has the same time text, and
rows are stored sorted by day so Parquet statistics skip the others) and appends the rest in
its own batch folder.  The stream checkpoint plus the
per-batch commit make a replayed batch a no-op, so an event is never emitted twice.  Files are
consumed oldest first, so the first emission is the first arrival.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.orders import first_arrivals
from strata.sources.catalog import TableStore
from strata.streaming.arrivals import stream_new_lines


def _day(column: str):
    """The first ten characters of an event's time text: the day in every ISO form."""
    return F.substring(F.col(column), 1, 10)


def within_days(batch: DataFrame, column: str = "_day") -> Column:
    """Whether a row's day lies between the batch's first and last, or is NULL.

    A re-delivered event carries the same time text, so no other row can match the batch.
    """
    days = batch.agg(F.min(column).alias("first"), F.max(column).alias("last")).first()
    return F.col(column).isNull() | F.col(column).between(days["first"], days["last"])


def dedup_stream(
    spark: SparkSession,
    store: TableStore,
    landing_path: str,
    contract: Sequence[str],
    out_table: str,
    checkpoint: str,
    file_format: str = "json",
    logical_root: str | None = None,
    max_files_per_trigger: int | None = 1000,
    day_column: str = "event_time",
) -> None:
    """Append first arrivals of not yet emitted events to ``out_table`` (with a ``_day`` column
    used to narrow later look-ups to the days a micro-batch holds)."""
    cols = list(contract)

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch_id in store.committed_batches(out_table):
            return
        firsts = first_arrivals(batch, cols).drop("copies").withColumn("_day", _day(day_column))
        if store.is_written(out_table) and store.current(out_table).batch_id is not None:
            emitted = store.read(out_table).where(within_days(firsts)).select(*[F.col(c).alias(f"_e_{c}") for c in cols])
            cond = [firsts[c].eqNullSafe(emitted[f"_e_{c}"]) for c in cols]
            firsts = firsts.join(emitted, cond, "left_anti")
        store.write_batch(firsts.sortWithinPartitions("_day"), out_table, batch_id)

    stream_new_lines(spark, store, landing_path, out_table, checkpoint, process, file_format, logical_root,
                     max_files_per_trigger)


def with_copies(emitted: DataFrame, bronze: DataFrame, contract: Sequence[str]) -> DataFrame:
    """Emitted first arrivals with the number of bronze rows equal to each (NULL equal to NULL)."""
    cols = list(contract)
    counts = bronze.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).select(
        *[F.col(c).alias(f"_b_{c}") for c in cols], "copies"
    )
    cond = [emitted[c].eqNullSafe(counts[f"_b_{c}"]) for c in cols]
    return emitted.join(counts, cond, "left").select(*cols, "first_file_path", "first_line_no", "copies")
