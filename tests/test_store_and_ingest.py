"""Versioned tables, quality rules, and the ingest job's write-audit-publish."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from strata.operators import quality as q
from strata.operators.spec import Expectation, load_entity_specs
from strata.operators.transform import ContractError, apply_rules, select_contract
from strata.plans import ingest
from strata.plans.workspace import Workspace
from strata.sources.catalog import TableNotFound, TableStore
from tests.helpers import rule, spec_row, specs_frame


def _store(spark, inputs=None):
    return TableStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"), inputs)


def test_versions_properties_and_failed_audit(spark):
    store = _store(spark)
    store.write(spark.range(3), "t", properties={"a": "1"})
    store.write(spark.range(5), "t", properties={"a": "2"})
    assert store.read("t").count() == 5 and store.properties("t") == {"a": "2"}

    def refuse():
        raise RuntimeError("audit failed")

    with pytest.raises(RuntimeError):
        store.write(spark.range(7), "t", audit=refuse)
    assert store.read("t").count() == 5
    assert [c.version for c in store.history("t")] == [1, 2]
    reopened = TableStore(spark, store.root)
    assert reopened.read("t").count() == 5 and reopened.properties("t") == {"a": "2"}
    with pytest.raises(TableNotFound):
        store.read("missing")


def test_merge_in_place_reads_current_and_writes_next(spark):
    store = _store(spark)
    store.write(spark.range(4), "t")
    store.write(store.read("t").where("id % 2 = 0"), "t")
    assert sorted(r.id for r in store.read("t").collect()) == [0, 2]


def test_rules_measured_before_drop_and_null_violates(spark):
    df = spark.createDataFrame([(1,), (-1,), (None,)], "x int")
    rules = [Expectation("drop", "positive", "x > 0")]
    (m,) = q.rule_metrics(df, rules, "d").collect()
    assert (m.passed, m.failed) == (1, 2)
    assert q.keep_valid(df, rules).count() == 1
    bad = q.quarantined(df, rules + [Expectation("drop", "a_not_null", "x IS NOT NULL")]).collect()
    assert sorted((r.x, tuple(r.failed_rules)) for r in bad if r.x is not None) == [(-1, ("positive",))]
    assert [tuple(r.failed_rules) for r in bad if r.x is None] == [("a_not_null", "positive")]


def test_contract_select_keeps_order_and_fails_on_absent_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert select_contract(df, ["c", "a"]).columns == ["c", "a"]
    assert select_contract(df, []).columns == ["a", "b", "c"]
    with pytest.raises(ContractError):
        select_contract(df, ["a", "zz"])


def test_apply_rules_emits_only_rule_columns(spark):
    spec = load_entity_specs(specs_frame(spark, spec_row(rules=[rule("a", "ta", "src.a * 10"), rule("b", "tb")])))[0]
    out = apply_rules(spark.createDataFrame([(1, "x", 5)], "a int, b string, c int"), spec.rules)
    assert out.columns == ["ta", "tb"] and tuple(out.first()) == (10, "x")


def _workspace(spark, specs_rows, tables: dict):
    inputs = tempfile.mkdtemp(prefix="inputs-", dir="/tmp")
    specs_frame(spark, *specs_rows).write.parquet(f"{inputs}/dataflow_spec.parquet")
    for name, df in tables.items():
        df.write.parquet(f"{inputs}/{name}.parquet")
    return Workspace.open(spark, inputs)


def test_fail_rule_keeps_previous_silver_and_metrics_count_all_rows(spark):
    row = spec_row(
        "df-1", group="g", entity="thing", source_format="delta",
        source_details={"raw_table": "raw_thing"}, select_columns=["id", "v"],
        rules=[rule("id", "thing_id"), rule("v", "value", type_="int")],
        quality={"expect_or_fail": {"has_id": "thing_id IS NOT NULL"}, "expect_or_drop": {"pos": "value > 0"},
                 "expect": {"small": "value < 10"}},
        cluster_by=["id", "thing_id"], properties={"owner": "me", "pf.env": "mine"},
    )
    good = spark.createDataFrame([("a", 1), ("b", -1), ("c", 20)], "id string, v int")
    ws = _workspace(spark, [row], {"raw_thing": good})
    (outcome,) = ingest.ingest_group(ws, "g")
    assert (outcome.bronze_rows, outcome.silver_rows, outcome.bronze_landed) == (3, 2, True)
    metrics = {r.rule_name: (r.passed, r.failed) for r in ws.store.read(ingest.QUALITY_LOG).collect()}
    assert metrics == {"has_id": (3, 0), "pos": (2, 1), "small": (2, 1)}
    props = ws.store.properties("thing_silver")
    assert props["owner"] == "me" and props["pf.env"] == "dev" and props["pf.dataflow_id"] == "df-1"
    assert ws.store.current("thing_bronze").cluster_by == ("id",)
    assert ws.store.current("thing_silver").cluster_by == ("thing_id",)

    bad = spark.createDataFrame([("a", 1), (None, 5)], "id string, v int")
    bad.write.mode("overwrite").parquet(f"{ws.store.inputs}/raw_thing.parquet")
    with pytest.raises(q.ExpectationFailed):
        ingest.ingest_group(ws, "g")
    assert sorted(r.thing_id for r in ws.store.read("thing_silver").collect()) == ["a", "c"]


def test_version_gate_blocks_before_any_write(spark):
    rows = [spec_row("df-1", group="g", entity="x", source_format="delta", source_details={"raw_table": "raw"},
                     rules=[rule("id", "tid")]),
            spec_row("df-2", group="g", entity="y", min_version="1.10.0", rules=[rule("id", "tid")])]
    ws = _workspace(spark, rows, {"raw": spark.createDataFrame([("a",)], "id string")})
    with pytest.raises(ingest.VersionBlocked):
        ingest.ingest_group(ws, "g")
    assert not ws.store.is_written("x_bronze") and not ws.store.is_written("x_silver")


def test_cluster_column_in_neither_layer_fails(spark):
    spec = load_entity_specs(specs_frame(spark, spec_row(rules=[rule("a", "ta")], cluster_by=["zz"])))[0]
    with pytest.raises(ingest.ClusterColumnError):
        ingest.layer_clustering(spec, ["a"], ["ta"])


def test_observed_metrics_equal_a_separate_pass(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("v"))
    rules = [Expectation("warn", "small", "v < 5"), Expectation("drop", "nonzero", "v <> 0")]
    observed, obs = q.observe_rules(df.repartitionByRange("v"), rules, "t-observe")
    observed.sortWithinPartitions("v").write.format("noop").mode("overwrite").save()
    assert sorted(q.metrics_rows(rules, obs.get)) == sorted(tuple(r) for r in q.rule_metrics(df, rules).collect())


def test_empty_bronze_builds_an_empty_silver_with_zero_metrics(spark):
    row = spec_row("df-1", group="g", entity="thing", source_format="delta", source_details={"raw_table": "raw"},
                   select_columns=["id", "v"], rules=[rule("id", "thing_id"), rule("v", "value", type_="int")],
                   quality={"expect_or_drop": {"pos": "value > 0"}, "expect_or_fail": {"id": "thing_id IS NOT NULL"}},
                   cluster_by=["thing_id"])
    ws = _workspace(spark, [row], {"raw": spark.createDataFrame([], "id string, v int")})
    (outcome,) = ingest.ingest_group(ws, "g")
    assert (outcome.bronze_rows, outcome.silver_rows) == (0, 0)
    assert ws.store.read("thing_silver").columns == ["thing_id", "value"]
    metrics = {r.rule_name: (r.passed, r.failed) for r in ws.store.read(ingest.QUALITY_LOG).collect()}
    assert metrics == {"pos": (0, 0), "id": (0, 0)}


def test_an_entity_without_column_rules_fails_clearly_and_others_still_run(spark):
    rows = [spec_row("df-1", group="g", entity="bare", source_format="delta", source_details={"raw_table": "raw"},
                     rules=None),
            spec_row("df-2", group="g", entity="ok", source_format="delta", source_details={"raw_table": "raw"},
                     rules=[rule("id", "tid")])]
    ws = _workspace(spark, rows, {"raw": spark.createDataFrame([("a",)], "id string")})
    got = {o.entity: (o.state, o.silver_rows) for o in ingest.ingest_group(ws, "g", stop_on_error=False)}
    assert got["ok"] == ("succeeded", 1) and got["bare"][0] == "failed"


def test_provenance_equals_the_properties_read_back_from_written_tables(spark, sf001):
    ws = Workspace.open(spark, sf001)
    outcomes = ingest.ingest_group(ws, "crm_core")
    spec = load_entity_specs(ws.specs(), "partner_feed")[0]
    ingest.build_silver(ws, spec, ingest.land_lines_batch(ws, spec, ws.store.read("landed_files")))
    written = [n for o in outcomes for n in (o.bronze_table, o.silver_table) if ws.store.is_written(n)]
    written += [spec.bronze_table, spec.silver_table]
    read_back = sorted(tuple(r) for r in ws.store.properties_frame(written).collect())
    computed = ingest.table_provenance(ws.specs(), ws.engine_version, ws.environment).where(
        F.col("table_name").isin(*written)
    )
    assert read_back == sorted(tuple(r) for r in computed.collect())
    assert "crm_opportunity" not in written  # external bronze is read, never written


def test_ingested_tables_are_queried_by_name_with_their_properties(spark):
    row = spec_row("df-1", group="g", entity="thing", source_format="delta", source_details={"raw_table": "raw_thing"},
                   select_columns=["id"], rules=[rule("id", "thing_id")], properties={"team": "it's \\me", "owner": "x"})
    ws = _workspace(spark, [row], {"raw_thing": spark.createDataFrame([("a",), ("b",)], "id string")})
    ws.database = "named_tables"
    ingest.ingest_group(ws, "g")
    other = spark.newSession()

    def properties(name):
        shown = other.sql(f"SHOW TBLPROPERTIES named_tables.{name}").collect()
        return {r.key: r.value for r in shown if not r.key.startswith("option.")}

    for name, column in (("thing_bronze", "id"), ("thing_silver", "thing_id")):
        assert {**properties(name), "owner": "x"} == ws.store.properties(name)
        assert properties(name)["team"] == "it's \\me"
        assert [r[0] for r in other.sql(f"SELECT {column} FROM named_tables.{name} ORDER BY 1").collect()] == ["a", "b"]

    ws.store.write(spark.createDataFrame([(7, "x")], "n int, m string"), "thing_silver", properties={"pf.env": "test"})
    ws.store.register("thing_silver", "named_tables")
    other.catalog.refreshTable("named_tables.thing_silver")
    assert [tuple(r) for r in other.sql("SELECT * FROM named_tables.thing_silver").collect()] == [(7, "x")]
    assert properties("thing_silver") == {"pf.env": "test"}


def test_set_properties_keeps_the_data_version(spark):
    store = _store(spark)
    store.write(spark.range(3), "t", properties={"a": "1"}, cluster_by=["id"])
    before = store.current("t")
    store.set_properties("t", {"a": "2", "b": "x"})
    after = TableStore(spark, store.root).current("t")
    assert (after.version, after.path, after.cluster_by) == (before.version, before.path, before.cluster_by)
    assert after.properties == {"a": "2", "b": "x"} and store.read("t").count() == 3
    with pytest.raises(TableNotFound):
        store.set_properties("nope", {})
