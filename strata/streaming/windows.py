"""Event-time windows over the landing stream, with late events quarantined.

Files are consumed oldest first.  The watermark a file is judged by is the greatest event time
of all earlier-arrived files minus the allowed lateness: earlier files of the same micro-batch
contribute through a cumulative maximum in arrival order, earlier micro-batches through the
carried maximum kept in a small horizon table.  Late events go to the late table; the first
arrival of each distinct event (re-deliveries are recognised against the events already seen)
feeds the hourly paid windows if it is paid and on time.  Every table is written per
micro-batch with the batch id, so a replayed batch changes nothing, and the windows are a
final aggregate over the appended on-time rows — the same totals however files were batched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.orders import (
    ARRIVAL,
    LATENESS,
    file_watermarks,
    first_arrivals,
    hourly_totals,
    late_events,
    paid_on_time,
    typed_events,
)
from strata.operators.transform import apply_rules
from strata.sources.catalog import TableStore
from strata.streaming.arrivals import stream_new_lines
from strata.streaming.dedup import within_days

ON_TIME_COLUMNS = ["currency", "order_id", "amount", "event_time"]


def _before(store: TableStore, table: str, batch_id: int) -> DataFrame | None:
    """State rows written by earlier micro-batches only, so a replayed batch sees what it saw."""
    if not store.is_written(table):
        return None
    return store.read(table).where(F.col("batch_id") < batch_id)


def paid_windows_stream(
    spark: SparkSession,
    store: TableStore,
    landing_path: str,
    spec,
    checkpoint: str,
    prefix: str = "partner_orders",
    file_format: str = "json",
    logical_root: str | None = None,
    max_files_per_trigger: int | None = 1000,
    delay: str = LATENESS,
) -> None:
    """Run until every present file is consumed; tables ``{prefix}_late``, ``_seen``,
    ``_on_time`` and ``_horizon`` hold the stream's state and results."""
    contract = list(spec.select_columns)
    late_t, seen_t, on_time_t, horizon_t = (f"{prefix}_{s}" for s in ("late", "seen", "on_time", "horizon"))

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch_id in store.committed_batches(horizon_t):
            return
        tag = F.lit(batch_id).cast("bigint").alias("batch_id")
        batch = batch.persist()
        try:
            horizon = _before(store, horizon_t, batch_id)
            carried = horizon.agg(F.max("max_event_time")).first()[0] if horizon is not None else None
            events = typed_events(batch, spec)
            marks = file_watermarks(events, delay)
            if carried is not None:
                floor = F.lit(carried) - F.expr(f"INTERVAL {delay}")
                marks = marks.withColumn("watermark_at", F.greatest(F.col("watermark_at"), floor))
            marks = marks.persist()
            store.write_batch(late_events(events, marks).select("*", tag), late_t, batch_id)

            firsts = first_arrivals(batch, contract).withColumn("_day", F.substring("event_time", 1, 10))
            seen = _before(store, seen_t, batch_id)
            if seen is not None:
                seen = seen.where(within_days(firsts)).select(*[F.col(c).alias(f"_s_{c}") for c in contract])
                firsts = firsts.join(seen, [firsts[c].eqNullSafe(seen[f"_s_{c}"]) for c in contract], "left_anti")
            store.write_batch(firsts.select(*contract, "_day", tag).sortWithinPartitions("_day"), seen_t, batch_id)
            arrived = firsts.select(
                *contract, F.col("first_file_path").alias("file_path"), F.col("first_line_no").alias("line_no"),
                F.col("first_file_modified_at").alias("file_modified_at"),
            )
            on_time = paid_on_time(apply_rules(arrived, spec.rules, keep=ARRIVAL), marks)
            store.write_batch(on_time.select(*ON_TIME_COLUMNS, tag), on_time_t, batch_id)
            top = events.agg(F.max("event_time").alias("max_event_time")).select("max_event_time", tag)
            store.write_batch(top, horizon_t, batch_id)
            marks.unpersist()
        finally:
            batch.unpersist()

    stream_new_lines(spark, store, landing_path, f"{prefix}_windows", checkpoint, process, file_format, logical_root,
                     max_files_per_trigger)


def hourly_from_stream(store: TableStore, prefix: str = "partner_orders") -> DataFrame:
    """Hourly paid windows: the final aggregate over the on-time rows appended so far."""
    return hourly_totals(store.read(f"{prefix}_on_time"))


def late_from_stream(store: TableStore, prefix: str = "partner_orders") -> DataFrame:
    """Late events quarantined by the windows stream."""
    return store.read(f"{prefix}_late").drop("batch_id")
