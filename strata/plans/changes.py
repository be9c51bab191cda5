"""Jobs over landed record versions: snapshots, history, change feeds, merges and
incremental loads driven by the stored high-water mark."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.rules import quote_name
from strata.functions.timestamps import mark_timestamp
from strata.operators import changes as ops
from strata.operators.spec import EntitySpec, load_entity_specs
from strata.plans.telemetry import MARK_LOG, MARK_SCHEMA, stored_marks
from strata.plans.workspace import Workspace, new_id, now_utc

VERSION_ORDER = ["SystemModstamp", "LastModifiedDate"]
DELETED = "IsDeleted"
SCD2_COLUMNS = ["AccountId", "StageName", "Amount", "CurrencyIsoCode", "Probability", "CloseDate", "IsWon", "IsDeleted"]


def _spec(ws: Workspace, group: str, entity: str) -> EntitySpec:
    found = load_entity_specs(ws.specs(), group, entity)
    if not found:
        raise LookupError(f"no active {entity!r} in {group!r}")
    return found[0]


def merge_current_versions(ws: Workspace, spec: EntitySpec, rows: DataFrame, silver: DataFrame) -> DataFrame:
    """Upsert the latest version of every key in ``rows`` into ``silver`` (deleted and dropped keys removed)."""
    src_key, tgt_key = spec.keys[0]
    current = ops.latest_per_key(rows, src_key, VERSION_ORDER)
    upserts, shaped = ops.silver_upserts(current, spec.rules, DELETED, spec.rules_for("drop"))
    return ops.merge_into(silver, upserts, shaped.select(tgt_key), tgt_key)


def stored_mark(ws: Workspace, source: str, entity: str):
    """(cursor_column, mark as a UTC datetime or None) from the marks table; None if no row."""
    rows = (
        stored_marks(ws)
        .where((F.col("source") == source) & (F.col("entity") == entity))
        .select("cursor_column", "last_value", mark_timestamp(F.col("last_value")).alias("mark"))
        .limit(1)
        .collect()
    )
    return (rows[0].cursor_column, rows[0].mark, rows[0].last_value) if rows else None


def opportunity_current_snapshot(spark, data_dir: str) -> DataFrame:
    """One current row per opportunity; opportunities whose latest version is deleted are left out."""
    ws = Workspace.open(spark, data_dir, label="changes")
    return ops.current_rows(ws.store.read("crm_opportunity"), "Id", VERSION_ORDER, DELETED)


def account_current_snapshot(spark, data_dir: str) -> DataFrame:
    """One current row per account id (deleted accounts kept)."""
    ws = Workspace.open(spark, data_dir, label="changes")
    return ops.latest_per_key(ws.store.read("crm_account"), "Id", VERSION_ORDER)


def opportunity_scd2_history(spark, data_dir: str) -> DataFrame:
    """Type-2 history: one row per opportunity version with its validity interval."""
    ws = Workspace.open(spark, data_dir, label="changes")
    return ops.scd2_history(ws.store.read("crm_opportunity"), "Id", "SystemModstamp", SCD2_COLUMNS)


def opportunity_change_feed(spark, data_dir: str) -> DataFrame:
    """Inserts, updates and deletes that bring the stale opportunity silver up to date."""
    ws = Workspace.open(spark, data_dir, label="changes")
    spec = _spec(ws, "crm_core", "opportunity")
    src_key, tgt_key = spec.keys[0]
    current = ops.latest_per_key(ws.store.read(spec.bronze_table), src_key, VERSION_ORDER)
    shaped = ops.apply_rules(current, spec.rules, keep=[DELETED])
    return ops.change_feed(shaped, ws.store.read(spec.silver_table), tgt_key, DELETED).withColumnRenamed(
        tgt_key, "opportunity_id"
    )


def opportunity_silver_merge(spark, data_dir: str) -> DataFrame:
    """Upsert current opportunity versions into silver by key, in place (a new table version)."""
    ws = Workspace.open(spark, data_dir, label="changes")
    spec = _spec(ws, "crm_core", "opportunity")
    merged = merge_current_versions(ws, spec, ws.store.read(spec.bronze_table), ws.store.read(spec.silver_table))
    ws.store.write(merged, spec.silver_table)
    return ws.store.read(spec.silver_table)


def incremental_extract_opportunity(spark, data_dir: str) -> DataFrame:
    """Opportunity rows newer than the stored mark; every row when no mark is stored.

    The mark becomes a literal, so the filter is pushed into the Parquet scan.
    """
    ws = Workspace.open(spark, data_dir, label="changes")
    rows = ws.store.read("crm_opportunity")
    found = stored_mark(ws, "crm_core", "opportunity")
    if found is None:
        return rows
    cursor, mark, _ = found
    if mark is None:
        return rows.where(F.lit(False))
    return rows.where(F.col(quote_name(cursor)) > F.lit(mark))


def opportunity_cursor_backfill(
    spark, data_dir: str, slice_days: int = 30, run_id: str | None = None, root: str | None = None
) -> DataFrame:
    """Catch silver up from bronze in cursor-ordered slices, storing the mark after each slice.

    Each round takes bronze rows after the current mark within one slice (starting at the
    first newer row), merges their latest versions into silver, and stores the round's
    greatest stamp as the mark.  A restart over the same ``root`` resumes from the last stored
    mark.  The final silver equals one merge of all rows after the starting mark.
    """
    ws = Workspace.open(spark, data_dir, root=root, label="backfill")
    spec = _spec(ws, "crm_core", "opportunity")
    run_id = run_id or new_id()
    cursor = spec.cursor_column or "SystemModstamp"
    bronze = ws.store.read(spec.bronze_table)
    found = stored_mark(ws, "crm_core", spec.entity)
    mark = found[1] if found else None
    step = _dt.timedelta(days=slice_days)
    col = F.col(quote_name(cursor))
    while True:
        newer = bronze.where(col > F.lit(mark)) if mark is not None else bronze.where(col.isNotNull())
        first = newer.agg(F.min(col)).first()[0]
        if first is None:
            break
        rows = newer.where(col <= F.lit(first + step))
        silver = ws.store.read(spec.silver_table)
        merged = merge_current_versions(ws, spec, rows, silver)
        ws.store.write(merged, spec.silver_table)
        top = rows.agg(F.max(col).cast("string").alias("v"), F.max(col).alias("t")).first()
        observed = ws.spark.createDataFrame(
            [("crm_core", spec.entity, cursor, top["v"], run_id, now_utc())], MARK_SCHEMA
        )
        ws.store.append(observed, MARK_LOG)
        mark = top["t"]
    return ws.store.read(spec.silver_table)
