"""A continuously upserted latest-state table per order, fed by the landing stream.

Each micro-batch is typed and filtered by the entity's rules and reduced to one partial state
per order (latest event by event time then arrival, event count, first arrival).  Partial states
combine by the same aggregation, so the final table is the same however the files were batched
or the stream restarted.  A batch only appends its partial state to a delta table (committed
with its batch id, so a replay is skipped); compaction upserts the deltas into the state table
by order_id as its next version, recording the last batch it covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.orders import latest_order_state, typed_events
from strata.sources.catalog import TableStore
from strata.streaming.arrivals import stream_new_lines

STATE_COLUMNS = ["order_id", "account_id", "amount", "currency", "status", "event_time", "file_modified_at",
                 "file_path", "line_no", "events", "first_seen_at"]


def merge_states(*states: DataFrame) -> DataFrame:
    """Combine per-order states: the later latest event, summed counts, the earlier first arrival."""
    both = states[0].select(*STATE_COLUMNS)
    for more in states[1:]:
        both = both.unionByName(more.select(*STATE_COLUMNS))
    return both.groupBy("order_id").agg(
        F.max(F.struct("event_time", "file_modified_at", "file_path", "line_no", "account_id", "amount", "currency",
                       "status")).alias("_m"),
        F.sum("events").alias("events"), F.min("first_seen_at").alias("first_seen_at"),
    ).select("order_id", "_m.account_id", "_m.amount", "_m.currency", "_m.status", "_m.event_time",
             "_m.file_modified_at", "_m.file_path", "_m.line_no", "events", "first_seen_at")


def _deltas(out_table: str) -> str:
    return f"{out_table}__delta"


def _parts(store: TableStore, out_table: str, upto_batch: int | None = None) -> list:
    """The state table and the partial states of the batches it does not cover yet."""
    parts = []
    base = store.current(out_table)
    if base is not None:
        parts.append(store.read(out_table))
    if store.is_written(_deltas(out_table)):
        deltas = store.read(_deltas(out_table))
        if base is not None and base.batch_id is not None:
            deltas = deltas.where(F.col("batch_id") > base.batch_id)
        if upto_batch is not None:
            deltas = deltas.where(F.col("batch_id") <= upto_batch)
        parts.append(deltas)
    return parts


def current_state(store: TableStore, out_table: str) -> DataFrame | None:
    """Every order's latest state: the state table merged with not yet compacted batches."""
    parts = _parts(store, out_table)
    return merge_states(*parts) if parts else None


def compact(store: TableStore, out_table: str, upto_batch: int) -> None:
    """Upsert the partial states of batches up to ``upto_batch`` into the state table."""
    base = store.current(out_table)
    if base is not None and base.batch_id is not None and base.batch_id >= upto_batch:
        return
    parts = _parts(store, out_table, upto_batch)
    if parts:
        store.write(merge_states(*parts), out_table, batch_id=upto_batch)


def latest_status_stream(
    spark: SparkSession,
    store: TableStore,
    landing_path: str,
    spec,
    out_table: str,
    checkpoint: str,
    file_format: str = "json",
    logical_root: str | None = None,
    max_files_per_trigger: int | None = 1000,
    compact_every: int = 10,
) -> None:
    """Run the latest-state stream until every present file is consumed.

    Each micro-batch appends only its per-order partial state (cost in proportion to the
    batch); every ``compact_every`` batches, and at the end of the run, the partial states are
    upserted into the state table by order_id.
    """
    last = {"batch": None}

    def process(batch: DataFrame, batch_id: int) -> None:
        delta = latest_order_state(typed_events(batch, spec, drop=True)).select(
            *STATE_COLUMNS, F.lit(batch_id).cast("bigint").alias("batch_id")
        )
        store.write_batch(delta, _deltas(out_table), batch_id)
        last["batch"] = batch_id
        if (batch_id + 1) % compact_every == 0:
            compact(store, out_table, batch_id)

    stream_new_lines(spark, store, landing_path, out_table, checkpoint, process, file_format, logical_root,
                     max_files_per_trigger)
    if last["batch"] is not None:
        compact(store, out_table, last["batch"])


def latest_status_view(state: DataFrame) -> DataFrame:
    """The latest-state table without its tie-breaking arrival columns."""
    return state.select("order_id", "account_id", "amount", "currency", "status", "event_time", "events",
                        "first_seen_at")
