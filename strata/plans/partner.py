"""Partner order feed jobs over a table of landed lines (batch), and the stream jobs that
land, de-duplicate and upsert from a landing folder.

The batch jobs read the landed lines as a table; the streaming jobs read the landing folder
file by file, oldest first.  Both use the same operators, so a batch job over all landed
lines equals the final result of the corresponding stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.operators import orders as ops
from strata.operators.landed import bronze_rows, malformed_lines
from strata.operators.spec import EntitySpec, load_entity_specs
from strata.plans.workspace import Workspace
from strata.sources.landing import table_as_landing
from strata.streaming.bronze import land_file_stream
from strata.streaming.dedup import dedup_stream, with_copies
from strata.streaming.latest import current_state, latest_status_stream, latest_status_view

GROUP, ENTITY = "partner_feed", "partner_orders"
LATEST_SCHEMA = ("order_id bigint, account_id string, amount decimal(18,2), currency string, status string, "
                 "event_time timestamp, events bigint, first_seen_at timestamp")
LINES = "landed_files"


def partner_spec(ws: Workspace) -> EntitySpec:
    """The active partner orders spec."""
    found = load_entity_specs(ws.specs(), GROUP, ENTITY)
    if not found:
        raise LookupError(f"no active {ENTITY!r} in {GROUP!r}")
    return found[0]


def _open(spark, data_dir: str) -> tuple[Workspace, EntitySpec, DataFrame]:
    ws = Workspace.open(spark, data_dir, label="partner")
    return ws, partner_spec(ws), ws.store.read(LINES)


def partner_orders_malformed_lines(spark, data_dir: str) -> DataFrame:
    """Every landed line that is not one JSON object, with the reason and the raw text."""
    _, _, lines = _open(spark, data_dir)
    return malformed_lines(lines)


def partner_order_lines(spark, data_dir: str) -> DataFrame:
    """One row per item of each order event's lines array."""
    _, spec, lines = _open(spark, data_dir)
    return ops.order_lines(ops.typed_events(lines, spec, keep=[*ops.ARRIVAL, "lines"]))


def partner_order_status_transitions(spark, data_dir: str) -> DataFrame:
    """How orders move between statuses, following each order's distinct events in time order."""
    _, spec, lines = _open(spark, data_dir)
    return ops.status_transitions(ops.deduplicated_events(lines, spec, drop=True))


def partner_account_sessions(spark, data_dir: str) -> DataFrame:
    """Each account's activity sessions, split by more than 30 minutes without events."""
    _, spec, lines = _open(spark, data_dir)
    return ops.activity_sessions(ops.deduplicated_events(lines, spec))


def partner_file_arrival_metrics(spark, data_dir: str) -> DataFrame:
    """Per landed file: parsed and malformed lines, orders, event-time range and arrival lag."""
    _, spec, lines = _open(spark, data_dir)
    return ops.file_metrics(lines, spec)


def partner_feed_key_evolution(spark, data_dir: str) -> DataFrame:
    """Top-level JSON keys outside the contract and when each first appeared."""
    _, spec, lines = _open(spark, data_dir)
    return ops.key_evolution(lines, spec.select_columns)


def partner_orders_late_events(spark, data_dir: str) -> DataFrame:
    """Events that arrived behind the two-hour event-time watermark of their file."""
    _, spec, lines = _open(spark, data_dir)
    return ops.late_arrivals(lines, spec)


def partner_orders_hourly_paid(spark, data_dir: str) -> DataFrame:
    """Paid orders per UTC hour and currency, leaving out events behind the watermark."""
    _, spec, lines = _open(spark, data_dir)
    return ops.hourly_paid(lines, spec)


def partner_orders_dedup(spark, data_dir: str) -> DataFrame:
    """Distinct events at their first arrival with their number of copies (batch form)."""
    _, spec, lines = _open(spark, data_dir)
    return ops.first_arrivals(lines, spec.select_columns).drop("first_file_modified_at")


def partner_orders_latest(spark, data_dir: str) -> DataFrame:
    """Each order's latest known state (batch form of the upserted stream table)."""
    _, spec, lines = _open(spark, data_dir)
    return latest_status_view(ops.latest_order_state(ops.typed_events(lines, spec, drop=True)))


def recon_partner_feed_run(spark, data_dir: str) -> DataFrame:
    """Land partner bronze from the landed lines, build silver, and reconcile the two."""
    from strata.plans.ingest import build_silver, land_lines_batch
    from strata.plans.recon import reconcile_group, run_results
    from strata.plans.workspace import new_id

    ws, spec, lines = _open(spark, data_dir)
    build_silver(ws, spec, land_lines_batch(ws, spec, lines))
    recon_id = new_id()
    reconcile_group(ws, GROUP, ENTITY, recon_id)
    return run_results(ws, recon_id)


# ---------------------------------------------------------------------------------------
# Stream jobs over a landing folder
# ---------------------------------------------------------------------------------------


def stream_bronze(ws: Workspace, landing_path: str, file_format: str = "json") -> DataFrame:
    """Land every not yet seen file of the landing folder as partner bronze; returns bronze."""
    spec = partner_spec(ws)
    land_file_stream(
        ws.spark, ws.store, landing_path, spec.bronze_table, spec.select_columns,
        ws.checkpoint_dir(spec.bronze_table), file_format=file_format,
        quarantine_table=f"{spec.bronze_table}_quarantine", logical_root=spec.source_details.get("path"),
    )
    return ws.store.read(spec.bronze_table)


def stream_dedup(ws: Workspace, landing_path: str, file_format: str = "json", table: str = "partner_orders_events",
                 max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Append the first arrival of every not yet emitted event; returns events with copy counts.

    Micro-batches must follow arrival order.  Where the files' modification times don't tell it, leave out
    ``max_files_per_trigger``, so that all files present make one micro-batch.
    """
    from strata.sources.landing import read_landing

    spec = partner_spec(ws)
    logical = spec.source_details.get("path")
    dedup_stream(ws.spark, ws.store, landing_path, spec.select_columns, table, ws.checkpoint_dir(table),
                 file_format=file_format, logical_root=logical, max_files_per_trigger=max_files_per_trigger)
    landed = read_landing(ws.spark, landing_path, file_format, logical_root=logical)
    emitted = ws.store.read(table).drop("_day")
    return with_copies(emitted, bronze_rows(landed, spec.select_columns), spec.select_columns)


def stream_latest_status(ws: Workspace, landing_path: str, file_format: str = "json",
                         table: str = "partner_orders_latest") -> DataFrame:
    """Upsert each order's latest state from not yet seen files; returns the table."""
    spec = partner_spec(ws)
    latest_status_stream(ws.spark, ws.store, landing_path, spec, table, ws.checkpoint_dir(table),
                         file_format=file_format, logical_root=spec.source_details.get("path"))
    state = current_state(ws.store, table)
    if state is None:
        return ws.spark.createDataFrame([], LATEST_SCHEMA)
    return latest_status_view(state)


def _open_stream(spark, data_dir: str) -> tuple[Workspace, str]:
    ws = Workspace.open(spark, data_dir, label="stream")
    return ws, table_as_landing(ws.store.input_path(LINES))


def partner_orders_bronze_stream(spark, data_dir: str) -> DataFrame:
    """Partner order bronze, streamed from the table of landed lines."""
    return stream_bronze(*_open_stream(spark, data_dir), "lines")


def partner_orders_dedup_stream(spark, data_dir: str) -> DataFrame:
    """Distinct partner order events at their first arrival, streamed from the table of landed lines."""
    return stream_dedup(*_open_stream(spark, data_dir), "lines", max_files_per_trigger=None)


def partner_orders_latest_status(spark, data_dir: str) -> DataFrame:
    """Each partner order's latest state, streamed from the table of landed lines."""
    return stream_latest_status(*_open_stream(spark, data_dir), "lines")


def partner_file_redeliveries(spark, data_dir: str) -> DataFrame:
    """Landed files that repeat an earlier file line for line, with the original and the delay."""
    from strata.operators.landed import file_copies

    _, _, lines = _open(spark, data_dir)
    return file_copies(lines)
