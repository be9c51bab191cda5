"""Stream jobs over a landing folder of JSON files written by the test (made-up order events)."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from dataclasses import replace

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from strata.operators.landed import bronze_rows
from strata.plans import ingest, partner
from strata.plans.workspace import Workspace

SPEC_PATH = "/landing/partner_orders/"
T0 = dt.datetime(2025, 5, 1, 12, 0, tzinfo=dt.timezone.utc)


def _event(ref, status, minutes, amount="10.5"):
    return json.dumps({"order_ref": ref, "account_ref": " 001A ", "amount": amount, "currency": "usd",
                       "status": status, "event_time": (T0 + dt.timedelta(minutes=minutes)).isoformat(),
                       "lines": [{"sku": "S", "qty": 1, "unit_price": 2.0}]})


def _land(folder, rel, lines, minutes):
    path = os.path.join(folder, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    at = (T0 + dt.timedelta(minutes=minutes)).timestamp()
    os.utime(path, (at, at))


def _workspace(spark, sf001, folder):
    return Workspace.open(spark, sf001, landing_roots={SPEC_PATH: folder})


FILE1 = [_event(1, "created", 0), "", '{"order_ref": 2, "sta', _event(2, "created", 1)]
FILE2 = [_event(1, "paid", 5), _event(2, "shipped", 6)]


def test_bronze_stream_restarts_without_loss_or_repeats(spark, sf001):
    folder = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    _land(folder, "2025/05/01/a.json", FILE1, 10)
    _land(folder, "2025/05/01/b.json", FILE2, 20)
    ws = _workspace(spark, sf001, folder)
    bronze = partner.stream_bronze(ws, folder)
    assert bronze.count() == 4
    quarantine = ws.store.read("partner_orders_bronze_quarantine")
    got = sorted((r.file_path, r.line_no, r.reason) for r in quarantine.collect())
    assert got == [(SPEC_PATH + "2025/05/01/a.json", 2, "empty"), (SPEC_PATH + "2025/05/01/a.json", 3, "invalid")]
    assert bronze.where(F.col("order_ref") == "1").select("lines").first()[0] == '[{"sku": "S", "qty": 1, "unit_price": 2.0}]'

    commits = len(ws.store.history("partner_orders_bronze"))
    assert partner.stream_bronze(ws, folder).count() == 4
    assert len(ws.store.history("partner_orders_bronze")) == commits  # no new files: nothing added

    _land(folder, "2025/05/02/a-again.json", FILE1, 30)  # re-delivered under a new name
    assert partner.stream_bronze(ws, folder).count() == 6


def test_dedup_stream_never_emits_an_event_twice(spark, sf001):
    folder = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    _land(folder, "d/a.json", FILE1, 10)
    ws = _workspace(spark, sf001, folder)
    partner.stream_dedup(ws, folder)
    _land(folder, "d/b.json", FILE2, 20)
    _land(folder, "d/c.json", FILE1, 30)
    events = partner.stream_dedup(ws, folder).collect()
    assert len(events) == 4
    firsts = {(r.order_ref, r.status): (r.first_file_path.rsplit("/", 1)[-1], r.first_line_no, r.copies) for r in events}
    assert firsts[("1", "created")] == ("a.json", 1, 2)
    assert firsts[("2", "shipped")] == ("b.json", 2, 1)


def test_an_empty_landing_folder_leaves_readable_empty_tables(spark, sf001):
    folder = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    ws = _workspace(spark, sf001, folder)
    bronze = partner.stream_bronze(ws, folder)
    assert bronze.count() == 0 and bronze.columns == list(partner.partner_spec(ws).select_columns)
    _land(folder, "late/a.json", FILE2, 5)
    assert partner.stream_bronze(ws, folder).count() == 2


def test_streams_over_the_table_of_landed_lines_equal_their_batch_forms(spark, sf001):
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=str)

    batch_bronze = ingest.partner_bronze(Workspace.open(spark, sf001))
    assert rows(partner.partner_orders_bronze_stream(spark, sf001)) == rows(batch_bronze)
    assert rows(partner.partner_orders_dedup_stream(spark, sf001)) == rows(partner.partner_orders_dedup(spark, sf001))
    assert rows(partner.partner_orders_latest_status(spark, sf001)) == rows(partner.partner_orders_latest(spark, sf001))


def _as_texts(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_values_come_back_as_written(spark):
    # made-up lines: the contract's names inside nested values, brackets in strings, repeated and escaped keys
    cases = {
        '{"meta":{"amount":3},"amount":12.50}': ("12.50", None),
        '{"meta":{"amount":12.50},"amount":"12.5"}': ("12.5", None),
        '{"lines":[{"o":[1.50, 2e3, "]}"]}, {} ],"amount":-0.10}': ("-0.10", '[{"o":[1.50, 2e3, "]}"]}, {} ]'),
        ' { "amo\\u0075nt" : true , "lines" : "a\\"b\\n[" } ': ("true", 'a"b\n['),
        '{"amount":1,"lines":null,"amount":"2"}': ("2", None),
        '{"amount":"","lines":{"amount":[[[1.0]]]}}': ("", '{"amount":[[[1.0]]]}'),
        '{}': (None, None),
    }
    rows = spark.createDataFrame(list(enumerate(cases)), "line_no int, line string")
    got = bronze_rows(rows, ["amount", "lines"], keep=["line_no"]).orderBy("line_no").collect()
    assert [(r.amount, r.lines) for r in got] == list(cases.values())
    deep = spark.createDataFrame([('{"amount":1.50,"lines":' + "[" * 99 + "]" * 99 + "}",)], "line string")
    assert bronze_rows(deep, ["lines"]).first()[0] == "[" * 99 + "]" * 99


def test_refreshing_silver_reads_new_batches_only_and_equals_a_full_build(spark, sf001):
    folder = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    ws = _workspace(spark, sf001, folder)
    spec = partner.partner_spec(ws)
    reads, read_batches = [], ws.store.read_batches
    ws.store.read_batches = lambda name, batches: reads.append(list(batches)) or read_batches(name, batches)
    refreshed = []
    for n, lines in enumerate([FILE1, FILE2, None, [_event(3, "paid", 9, amount="x"), _event(None, "paid", 9)]]):
        if lines:
            _land(folder, f"{n}.json", lines, 10 * n)
        ingest.land_files(ws, spec)
        refreshed.append(ingest.refresh_silver(ws, spec).collect())
    assert reads == [[0], [1], [2]] and refreshed[2] == []

    full = _workspace(spark, sf001, folder)
    metrics = ingest.build_silver(full, spec, ws.table(spec.bronze_table)).collect()
    assert _as_texts(ws.table(spec.silver_table)) == _as_texts(full.table(spec.silver_table))
    for m in metrics:
        parts = [r for rows in refreshed for r in rows if (r.action, r.rule_name) == (m.action, m.rule_name)]
        assert (sum(r.passed for r in parts), sum(r.failed for r in parts)) == (m.passed, m.failed)

    changed = replace(spec, spec_version=99)  # another spec builds silver anew from all batches
    ingest.refresh_silver(ws, changed)
    assert reads[-1] == [0, 1, 2]
    assert _as_texts(ws.table(spec.silver_table)) == _as_texts(full.table(spec.silver_table))


def test_every_group_reports_its_outcome(spark, sf001):
    got = {r.dataflow_group: r.outcome for r in ingest.ingest_given_groups(spark, sf001).collect()}
    assert got == {"crm_core": "succeeded", "partner_feed": "succeeded", "finance": "blocked", "marketing": "failed"}
