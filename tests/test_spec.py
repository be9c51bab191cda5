"""Spec-table rules: version gate, column rules, keys and expectations."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from strata.functions.versions import version_allowed, version_parts
from strata.operators import spec as ops
from tests.helpers import rule, spec_row, specs_frame


def _allowed(spark, text, engine):
    df = spark.createDataFrame([(text,)], "v string")
    return df.select(version_allowed(F.col("v"), engine).alias("a")).first()["a"]


def test_versions_compare_by_their_first_three_numbers(spark):
    draw = random.Random(11)
    pieces = ["0", "4", "7", "12", "03", " 5", "+6", "x", "8b", ""]
    versions = [".".join(draw.choices(pieces[: draw.choice([6, 10])], k=draw.randint(1, 5))) for _ in range(300)]

    def numbers(version):
        kept = [part.strip() for part in version.strip().split(".")[:3]]
        return [int(k) for k in kept] if all(re.fullmatch("[+-]?[0-9]+", k) for k in kept) else [0, 0, 0]

    rows = spark.createDataFrame([(v,) for v in [*versions, None]], "v string")
    got = {r.v: (r.parts, r.ok) for r in rows.select(
        "v", version_parts(F.col("v")).alias("parts"), version_allowed(F.col("v"), "4.7.12").alias("ok")).collect()}
    for v in versions:
        assert got[v] == (numbers(v), not v.strip() or numbers(v) <= [4, 7, 12]), v
    assert got[None][1]


def test_version_edge_cases(spark):
    assert _allowed(spark, "1.3", "1.3.0")  # a shorter equal prefix is smaller
    assert not _allowed(spark, "1.10.0", "1.3.0")
    assert _allowed(spark, "2.0.0-rc1", "1.3.0")


def test_group_blocked_when_any_active_spec_is_refused(spark):
    specs = specs_frame(
        spark,
        spec_row("a", group="g1", min_version="1.10.0"),
        spec_row("b", group="g1", min_version="1.0"),
        spec_row("c", group="g2", min_version=None),
        spec_row("d", group="g2", min_version="9.0", active=False),
    )
    got = {r.dataflow_id: (r.allowed, r.group_blocked) for r in ops.version_gate(specs, "1.3.0").collect()}
    assert got == {"a": (False, True), "b": (True, True), "c": (True, False)}


def test_column_rule_defaults(spark):
    specs = specs_frame(spark, spec_row(rules=[rule("src_col", "tgt_col", compare={})]))
    r = ops.column_rules(specs).first()
    assert (r.compare_enabled, r.transform, r.normalize, r.tolerance) == (True, None, None, None)


def test_compare_enabled_absent_false_and_explicit_null(spark):
    rules = [
        rule("a", "ta"),
        rule("b", "tb", compare={"enabled": False}),
        rule("c", "tc", compare={"enabled": None}),
        rule("d", "td", compare={"enabled": True, "tolerance": 0}),
        rule("e", "te", compare={"normalize": "lowercase"}),
        rule("f", "tf", compare={"normalize": "LOWER(value)"}),
        rule("g", "tg", transform="  "),
    ]
    got = {r.target: r for r in ops.column_rules(specs_frame(spark, spec_row(rules=rules))).collect()}
    assert [got[t].compare_enabled for t in ("ta", "tb", "tc", "td")] == [True, False, False, True]
    assert got["td"].tolerance == 0.0
    assert got["te"].normalize is None and got["tf"].normalize == "LOWER(value)"
    assert got["tg"].transform is None
    assert [got[t].position for t in ("ta", "tb", "tg")] == [0, 1, 6]


def test_null_empty_and_malformed_rule_json(spark):
    specs = specs_frame(spark, spec_row("a", rules=None), spec_row("b", rules=""), spec_row("c", rules="[]"))
    assert ops.column_rules(specs).count() == 0
    with pytest.raises(Exception):
        ops.column_rules(specs_frame(spark, spec_row("x", rules="[{not json"))).collect()


def test_expectations_warn_alias_and_actions(spark):
    specs = specs_frame(
        spark,
        spec_row("a", quality={"expect_or_warn": {"a": "x > 0"}, "expect_or_fail": {"b": "y IS NOT NULL"}}),
        spec_row("b", quality=None),
        spec_row("c", quality={"expect": {"k": "x > 1"}, "expect_or_warn": {"w": "x > 2"}, "other": {"o": "1=0"}}),
        spec_row("d", quality={}),
    )
    got = sorted(tuple(r) for r in ops.expectation_rules(specs).collect())
    assert got == [
        ("a", "fail", "b", "y IS NOT NULL"),
        ("a", "warn", "a", "x > 0"),
        ("c", "warn", "k", "x > 1"),
    ]


def test_keys(spark):
    specs = specs_frame(
        spark, spec_row("a", keys=[{"source": "id", "target": "sid"}, {"source": "n", "target": "tn"}]),
        spec_row("b", keys=None),
    )
    got = [tuple(r) for r in ops.key_rules(specs).orderBy("dataflow_id", "position").collect()]
    assert got == [("a", 0, "id", "sid"), ("a", 1, "n", "tn")]


def test_active_split_treats_null_as_tombstoned(spark):
    specs = specs_frame(spark, spec_row("a", active=True), spec_row("b", active=False), spec_row("c", active=None))
    got = {r.dataflow_id: r.active for r in ops.spec_status(specs).collect()}
    assert got == {"a": True, "b": False, "c": False}


def test_entity_spec_loader_matches_expanded_views(spark):
    specs = specs_frame(
        spark,
        spec_row("a", keys=[{"source": "id", "target": "sid"}],
                 rules=[rule("id", "sid", compare={"enabled": False}), rule("n", "tn", "UPPER(src.n)")],
                 quality={"expect_or_drop": {"d": "tn IS NOT NULL"}}),
    )
    (e,) = ops.load_entity_specs(specs)
    assert [r.target for r in e.rules] == ["sid", "tn"]
    assert [r.target for r in e.compared] == ["tn"]
    assert e.keys == (("id", "sid"),)
    assert [(x.action, x.name) for x in e.expectations] == [("drop", "d")]


def test_validation_flags_defects(spark):
    specs = specs_frame(
        spark,
        spec_row("a", rules="[{broken", cluster_by=["zz"], select_columns=["x"]),
        spec_row("b", rules=[rule("x", None)], quality={"audit": {"r": "1=1"}}),
        spec_row("c", rules=[rule("x", "tx", compare={"normalize": "lowercase"})], keys=None),
        spec_row("d", min_version="9.9.9"),
        spec_row("e", rules=[rule("x", "tx")], keys=[{"source": "x", "target": "tx"}], cluster_by=["tx", "x"],
                 select_columns=["x"]),
    )
    got = {(r.dataflow_id, r.problem) for r in ops.validate_specs(specs).collect()}
    assert got == {
        ("a", "bad_json"), ("a", "cluster_unknown"),
        ("b", "rule_incomplete"), ("b", "unknown_action"), ("b", "no_keys"),
        ("c", "normalize_ignored"), ("c", "no_keys"),
        ("d", "version_blocked"),
    }


def test_values_with_quotes_round_trip_as_columns(spark):
    # a group and entity named with quotes and a backslash: values are columns, never SQL text
    name = "o'brien \\ \"x\""
    specs = specs_frame(spark, spec_row("q-1", group=name, entity=name), spec_row("q-2", group="other"))
    got = [tuple(r) for r in ops.spec_status(specs, name, name).collect()]
    assert got == [(name, "q-1", name, True)]
    assert ops.active_specs(specs, name).count() == 1
