"""Run log and high-water marks, plus reports over the run history.

The run log appends one row per active entity of a group with the total rows of its bronze and
silver tables (bronze first: its count survives a silver error) and a state; a table that
cannot be read marks the entity failed with up to 300 characters of the error and the job
goes on.  For succeeded entities with a cursor column the observed maximum is upserted into
the log of marks; the count and the maximum come from one scan.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators import anomaly
from strata.operators import run_history as rh
from strata.operators.spec import active_specs, load_entity_specs
from strata.operators.telemetry import (
    count_and_mark, high_water_mark as _hwm, latest_marks, mark_regressions, upsert_marks,
)
from strata.plans.recon import NoActiveEntity
from strata.plans.workspace import Workspace, new_id, now_utc

LOG = logging.getLogger(__name__)
RUNS = "ingestion_runs"
MARKS = "watermarks"
MARK_LOG = "watermark_log"
RUN_SCHEMA = (
    "run_id string, source string, entity string, trigger_type string, bronze_table string, "
    "silver_table string, bronze_count bigint, silver_count bigint, state string, started_at timestamp, "
    "finished_at timestamp, detail string"
)
MARK_SCHEMA = (
    "source string, entity string, cursor_column string, last_value string, last_run_id string, "
    "updated_at timestamp"
)


def _bronze_count(bronze: DataFrame, spec) -> tuple:
    """(rows, mark); a cursor column that cannot be read only warns, and the stored mark stays."""
    try:
        return count_and_mark(bronze, spec.cursor_column)
    except AnalysisException as exc:
        LOG.warning("no high-water mark for %s: %s", spec.entity, str(exc)[:300])
        return count_and_mark(bronze, None)


def run_log(ws: Workspace, group: str, run_id: str | None = None, trigger_type: str = "schedule",
            runs_table: str = RUNS) -> DataFrame:
    """Append one run row per active entity of ``group`` and upsert observed marks; returns the rows."""
    run_id = run_id or new_id()
    specs = load_entity_specs(ws.specs(), group)
    if not specs:
        raise NoActiveEntity(f"no active entity in group {group!r}")
    started = now_utc()
    rows, marks = [], []
    for spec in specs:
        counts = {"bronze": None, "silver": None}
        state, detail, mark = "succeeded", None, None
        try:
            if spec.bronze_table:
                counts["bronze"], mark = _bronze_count(ws.store.read(spec.bronze_table), spec)
            if spec.silver_table:
                counts["silver"], _ = count_and_mark(ws.store.read(spec.silver_table), None)
        except Exception as exc:
            # a failed read is recorded for this entity; the others are still logged
            state, detail = "failed", str(exc)[:300]
        rows.append((run_id, group, spec.entity, trigger_type, spec.bronze_table, spec.silver_table,
                     counts["bronze"], counts["silver"], state, started, now_utc(), detail))
        if state == "succeeded" and spec.cursor_column and spec.bronze_table and mark is not None:
            marks.append((group, spec.entity, spec.cursor_column, mark, run_id, now_utc()))
    logged = ws.spark.createDataFrame(rows, RUN_SCHEMA)
    ws.store.append(logged, runs_table)
    if marks:
        try:
            ws.store.append(ws.spark.createDataFrame(marks, MARK_SCHEMA), MARK_LOG)
        except Exception as exc:
            # a mark that cannot be stored only warns; the run rows are already written
            LOG.warning("high-water marks of %s not stored: %s", group, str(exc)[:300])
    return ws.store.read(runs_table).where(F.col("run_id") == run_id)


def stored_marks(ws: Workspace) -> DataFrame:
    """Every entity's current mark: its latest logged one, else the one in the table of earlier marks.

    Marks are only ever appended, so groups that log at the same time keep each other's marks.
    """
    earlier = ws.store.read(MARKS) if ws.store.exists(MARKS) else ws.spark.createDataFrame([], MARK_SCHEMA)
    if not ws.store.exists(MARK_LOG):
        return earlier
    return upsert_marks(earlier, latest_marks(ws.store.read(MARK_LOG)))


def bronze_view(ws: Workspace, spec) -> DataFrame | None:
    """The entity's bronze: the table if it exists, else — for a snapshot-fed entity — the raw
    table narrowed to the contract, which is exactly what landing would write."""
    from strata.operators.transform import select_contract

    if spec.bronze_table and ws.store.exists(spec.bronze_table):
        return ws.store.read(spec.bronze_table)
    if spec.source_format == "delta" and spec.lands_bronze() and ws.store.exists(spec.source_details["raw_table"]):
        return select_contract(ws.store.read(spec.source_details["raw_table"]), spec.select_columns)
    return None


def observed_marks(ws: Workspace, group: str, run_id: str) -> DataFrame:
    """High-water marks of the group's active entities that declare a cursor and have bronze."""
    frames = []
    for spec in load_entity_specs(ws.specs(), group):
        bronze = bronze_view(ws, spec) if spec.cursor_column else None
        if bronze is None:
            continue
        frames.append(
            _hwm(bronze, spec.cursor_column).where(F.col("last_value").isNotNull()).select(
                F.lit(group).alias("source"), F.lit(spec.entity).alias("entity"),
                F.lit(spec.cursor_column).alias("cursor_column"), "last_value",
                F.lit(run_id).alias("last_run_id"), F.lit(now_utc()).alias("updated_at"),
            )
        )
    if not frames:
        return ws.spark.createDataFrame([], MARK_SCHEMA)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------------------------------
# Jobs over a folder of given tables
# ---------------------------------------------------------------------------------------


def run_log_crm_core(spark, data_dir: str, run_id: str | None = None, trigger_type: str = "schedule") -> DataFrame:
    """Log a crm_core run with table totals and upsert the observed marks."""
    ws = Workspace.open(spark, data_dir, label="runlog")
    return run_log(ws, "crm_core", run_id, trigger_type).select(
        "run_id", "source", "entity", "trigger_type", "bronze_table", "silver_table",
        "bronze_count", "silver_count", "state",
    )


def high_water_mark(spark, data_dir: str) -> DataFrame:
    """Each crm_core entity's observed high-water mark over its bronze, as text."""
    ws = Workspace.open(spark, data_dir, label="marks")
    return observed_marks(ws, "crm_core", new_id()).select("source", "entity", "cursor_column", "last_value")


def watermark_upsert(spark, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Log the newly observed marks; every entity's mark after that."""
    ws = Workspace.open(spark, data_dir, label="marks")
    ws.store.append(observed_marks(ws, "crm_core", run_id or new_id()), MARK_LOG)
    return stored_marks(ws)


def watermark_regression(spark, data_dir: str) -> DataFrame:
    """Entities whose newly observed mark is earlier than the stored one."""
    ws = Workspace.open(spark, data_dir, label="marks")
    return mark_regressions(stored_marks(ws), observed_marks(ws, "crm_core", new_id()))


def _runs(spark, data_dir: str) -> DataFrame:
    return Workspace.open(spark, data_dir, label="history").store.read(RUNS)


def run_history_latest_state(spark, data_dir: str) -> DataFrame:
    """The most recent logged run of each source and entity."""
    return rh.latest_run(_runs(spark, data_dir))


def run_failure_summary(spark, data_dir: str) -> DataFrame:
    """Run counts, failures and first/last failure per source and entity."""
    return rh.failure_summary(_runs(spark, data_dir))


def run_duration_monthly(spark, data_dir: str) -> DataFrame:
    """Run count, mean and maximum duration per entity and calendar month."""
    return rh.duration_by_month(_runs(spark, data_dir))


def row_count_growth_daily(spark, data_dir: str) -> DataFrame:
    """Bronze and silver size per entity and day with the change from the previous logged day."""
    return rh.daily_growth(_runs(spark, data_dir))


def run_volume_outliers(spark, data_dir: str) -> DataFrame:
    """Runs whose bronze count jumps away from the entity's previous ten runs."""
    return rh.volume_outliers(_runs(spark, data_dir))


def freshness_report(spark, data_dir: str, as_of=None) -> DataFrame:
    """Time since each active entity's last succeeded run, as of ``as_of`` (default: latest finish)."""
    ws = Workspace.open(spark, data_dir, label="history")
    runs = ws.store.read(RUNS)
    moment = F.lit(as_of).cast("timestamp") if as_of is not None else F.lit(
        runs.agg(F.max("finished_at")).first()[0]
    ).cast("timestamp")
    entities = active_specs(ws.specs()).select("dataflow_group", "entity")
    return rh.freshness(runs, entities, moment)


def run_volume_anomaly_model(spark, data_dir: str, training_share: float = 0.8, threshold: float = 3.5) -> DataFrame:
    """Learn normal volume and duration per entity on the earlier runs; score the later ones.

    Runs started before the ``training_share`` quantile of start times train the model; the
    rest are scored (held out).
    """
    ws = Workspace.open(spark, data_dir, label="history")
    feats = anomaly.run_features(ws.store.read(RUNS))
    cut = feats.agg(F.percentile_approx(F.unix_micros("started_at"), training_share, anomaly.ACCURACY)).first()[0]
    micros = F.unix_micros("started_at")
    model = anomaly.fit(feats.where(micros < F.lit(cut)))
    return anomaly.score(feats.where(micros >= F.lit(cut)), model, threshold)


def quality_metrics_history(spark, data_dir: str) -> DataFrame:
    """Each quality rule's pass rate over successive ingest runs, flagging a rule that starts failing."""
    return rh.rule_history(Workspace.open(spark, data_dir, label="history").store.read("quality_metrics"))


def recon_rate_trend(spark, data_dir: str) -> DataFrame:
    """Each entity's reconciliation rates over recorded runs, flagging every drop."""
    return rh.rate_trend(Workspace.open(spark, data_dir, label="history").store.read("recon_entity_result"))


def run_log_with_marks(ws: Workspace, group: str) -> DataFrame:
    """Log a run of ``group`` and show each entity's state and counts with the mark stored after it."""
    logged = run_log(ws, group).select("entity", "state", "bronze_count", "silver_count")
    marks = stored_marks(ws).where(F.col("source") == group).select("entity", "last_value").distinct()
    return logged.join(marks, "entity", "left")
