"""Schema drift, field catalog, run log and high-water marks."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from strata.plans import telemetry
from strata.plans.workspace import Workspace
from tests.helpers import spec_row, specs_frame

DOC_DDL = "doc_id string, connection string, object_name string, fetched_at timestamp, body string"
T0 = dt.datetime(2025, 1, 1)


def _doc(doc_id, obj, names, at=T0, connection="crm_main", **extra):
    fields = [{"name": n, "type": "string"} for n in names]
    return (doc_id, connection, obj, at, json.dumps({"name": obj, "fields": fields, **extra}))


def _ws(spark, specs, tables):
    inputs = tempfile.mkdtemp(prefix="inputs-", dir="/tmp")
    specs.write.parquet(f"{inputs}/dataflow_spec.parquet")
    for name, df in tables.items():
        df.write.parquet(f"{inputs}/{name}.parquet")
    return Workspace.open(spark, inputs)


def test_run_log_counts_bronze_first_and_goes_on(spark):
    specs = specs_frame(
        spark,
        spec_row("df-1", group="src", entity="a", target_details={"bronze_table": "a_b", "silver_table": "a_s"},
                 source_details={"cursor_column": "c"}),
        spec_row("df-2", group="src", entity="b", target_details={"bronze_table": "b_b", "silver_table": "b_s"}),
    )
    a_b = spark.createDataFrame([(9,), (10,)], "c int")
    ws = _ws(spark, specs, {"a_b": a_b, "watermarks": spark.createDataFrame(
        [("src", "a", "c", "99", "old", T0)], telemetry.MARK_SCHEMA)})
    rows = {r.entity: r for r in telemetry.run_log(ws, "src", "run-1").collect()}
    assert (rows["a"].state, rows["a"].bronze_count, rows["a"].silver_count) == ("failed", 2, None)
    assert rows["a"].detail and len(rows["a"].detail) <= 300
    assert (rows["b"].state, rows["b"].bronze_count) == ("failed", None)
    assert rows["a"].started_at == rows["b"].started_at
    marks = {r.entity: r.last_value for r in telemetry.stored_marks(ws).collect()}
    assert marks == {"a": "99"}  # a failed entity's mark is not moved


def test_groups_that_log_at_once_keep_each_others_marks(spark):
    details = {"cursor_column": "c"}
    specs = specs_frame(
        spark, spec_row("df-1", group="one", entity="a", source_details=details, target_details={"bronze_table": "t"}),
        spec_row("df-2", group="two", entity="a", source_details=details, target_details={"bronze_table": "t"}),
    )
    old = [("one", "a", "c", "99", "old", T0), ("three", "a", "c", "5", "old", T0)]
    first = _ws(spark, specs, {"t": spark.createDataFrame([(9,), (10,)], "c int"),
                               "watermarks": spark.createDataFrame(old, telemetry.MARK_SCHEMA)})
    second = Workspace.open(spark, first.store.inputs, root=first.store.root)
    assert first.store.exists("watermarks") and second.store.exists("watermarks")  # both have looked before either writes
    telemetry.run_log(first, "one", "run-1")
    telemetry.run_log(second, "two", "run-2")
    for ws in (first, second, Workspace.open(spark, first.store.inputs, root=first.store.root)):
        got = {r.source: (r.last_value, r.last_run_id) for r in telemetry.stored_marks(ws).collect()}
        assert got == {"one": ("10", "run-1"), "two": ("10", "run-2"), "three": ("5", "old")}
        assert sorted(r.run_id for r in ws.store.read(telemetry.RUNS).collect()) == ["run-1", "run-2"]
