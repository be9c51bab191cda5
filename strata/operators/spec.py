"""Spec-table queries: which entities are live, and what their JSON rules say.

Everything here is a DataFrame over the spec table; rule JSON is expanded with ``from_json``
in FAILFAST mode so that malformed JSON fails the job instead of silently reading as NULL.
Jobs then collect the (small) expanded rule rows into :class:`EntitySpec` objects.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata import ENGINE_VERSION
from strata.functions.rules import has_value_placeholder
from strata.functions.versions import version_allowed

RULES_SCHEMA = "array<struct<name:string,target:string,type:string,transform:string,compare:string>>"
KEYS_SCHEMA = "array<struct<source:string,target:string>>"
QUALITY_SCHEMA = "map<string,string>"
ACTION_MAPS = "map<string,string>"
KNOWN_ACTIONS = ("expect", "expect_or_warn", "expect_or_drop", "expect_or_fail")
FAILFAST = {"mode": "FAILFAST"}


def _json_text(col: str) -> Column:
    """NULL for NULL or blank JSON text, else the text."""
    return F.when(F.trim(F.col(col)) != "", F.col(col))


def is_active(col: str = "is_active") -> Column:
    """Only an explicit true is active; false and NULL are tombstoned."""
    return F.coalesce(F.col(col), F.lit(False))


def spec_status(specs: DataFrame, group: str | None = None, entity: str | None = None) -> DataFrame:
    """Every spec row (optionally of one group / entity) marked active or tombstoned."""
    out = specs
    if group is not None:
        out = out.where(F.col("dataflow_group") == F.lit(group))
    if entity is not None:
        out = out.where(F.col("entity") == F.lit(entity))
    return out.select("dataflow_group", "dataflow_id", "entity", is_active().alias("active"))


def active_specs(specs: DataFrame, group: str | None = None, entity: str | None = None) -> DataFrame:
    """Spec rows with is_active true, optionally of one group or entity."""
    out = specs.where(is_active())
    if group is not None:
        out = out.where(F.col("dataflow_group") == F.lit(group))
    if entity is not None:
        out = out.where(F.col("entity") == F.lit(entity))
    return out


def version_gate(specs: DataFrame, engine_version: str = ENGINE_VERSION) -> DataFrame:
    """Active specs with whether this engine may run them; a group with any refusal is blocked."""
    act = specs.where(is_active()).select(
        "dataflow_group",
        "dataflow_id",
        F.col("framework_min_version").alias("min_version"),
        version_allowed(F.col("framework_min_version"), engine_version).alias("allowed"),
    )
    by_group = Window.partitionBy("dataflow_group")
    return act.withColumn("group_blocked", ~F.min("allowed").over(by_group))


def _rule_struct(r: Column) -> Column:
    cmp = r["compare"]
    normalize = F.get_json_object(cmp, "$.normalize")
    return F.struct(
        r["name"].alias("name"),
        r["target"].alias("target"),
        r["type"].alias("type"),
        F.when(F.trim(r["transform"]) != "", r["transform"]).alias("transform"),
        _rule_compared(cmp).alias("compare_enabled"),
        F.when(normalize.rlike(r"\bvalue\b"), normalize).alias("normalize"),
        F.get_json_object(cmp, "$.tolerance").try_cast("double").alias("tolerance"),
    )


def rules_array(specs_col: str = "column_transforms") -> Column:
    """array<struct> of a spec's column rules with compare defaults filled in."""
    parsed = F.from_json(_json_text(specs_col), RULES_SCHEMA, FAILFAST)
    return F.transform(parsed, _rule_struct)


def keys_array(specs_col: str = "primary_keys") -> Column:
    """array<struct<source, target>> of a spec's business-key pairs."""
    return F.from_json(_json_text(specs_col), KEYS_SCHEMA, FAILFAST)


def expectations_array(specs_col: str = "data_quality_expectations") -> Column:
    """array<struct<action, rule_name, predicate>>; ``expect`` wins over ``expect_or_warn``."""
    q = F.from_json(_json_text(specs_col), QUALITY_SCHEMA, FAILFAST)

    def action_map(key: str) -> Column:
        return F.from_json(F.element_at(q, F.lit(key)), ACTION_MAPS, FAILFAST)

    def entries(action: str, rules: Column) -> Column:
        return F.transform(
            F.map_entries(F.coalesce(rules, F.create_map().cast(ACTION_MAPS))),
            lambda e: F.struct(F.lit(action).alias("action"), e["key"].alias("rule_name"),
                               e["value"].alias("predicate")),
        )

    expect, warn = action_map("expect"), action_map("expect_or_warn")
    warn_rules = F.when(F.coalesce(F.size(expect), F.lit(0)) > 0, expect).otherwise(warn)
    return F.when(
        q.isNotNull(),
        F.concat(entries("warn", warn_rules), entries("drop", action_map("expect_or_drop")),
                 entries("fail", action_map("expect_or_fail"))),
    )


def column_rules(specs: DataFrame) -> DataFrame:
    """One row per column rule with compare defaults filled in.

    ``compare`` is read as raw JSON text first, because an explicit ``"enabled": null``
    disables the column while an absent ``enabled`` leaves it on, and ``from_json`` into a
    boolean cannot tell the two apart.
    """
    rules = specs.select("dataflow_id", F.posexplode(rules_array()).alias("position", "r"))
    return rules.select("dataflow_id", F.col("position").cast("int").alias("position"), "r.*")


def _rule_compared(cmp: Column) -> Column:
    """compare.enabled: on when compare or its key is absent, off for false or an explicit null."""
    has_enabled = F.coalesce(F.array_contains(F.json_object_keys(cmp), "enabled"), F.lit(False))
    enabled_text = F.get_json_object(cmp, "$.enabled")
    return (
        F.when(cmp.isNull() | ~has_enabled, F.lit(True))
        .when(enabled_text.isNull(), F.lit(False))
        .otherwise(F.lower(enabled_text) == "true")
    )


def key_rules(specs: DataFrame) -> DataFrame:
    """(dataflow_id, position, source, target) per business-key pair, 0-based in listed order."""
    parsed = specs.select(
        "dataflow_id", F.from_json(_json_text("primary_keys"), KEYS_SCHEMA, FAILFAST).alias("keys")
    )
    return parsed.select("dataflow_id", F.posexplode("keys").alias("position", "k")).select(
        "dataflow_id",
        F.col("position").cast("int").alias("position"),
        F.col("k.source").alias("source"),
        F.col("k.target").alias("target"),
    )


def expectation_rules(specs: DataFrame) -> DataFrame:
    """(dataflow_id, action, rule_name, predicate); ``expect`` wins over ``expect_or_warn``."""
    return specs.select("dataflow_id", F.inline(expectations_array()))


def validate_specs(specs: DataFrame, engine_version: str = ENGINE_VERSION) -> DataFrame:
    """(dataflow_id, problem, detail) for every defect that would break or weaken a job."""
    valid_json = {
        c: F.col(c).isNull() | (F.trim(F.col(c)) == "") | F.try_parse_json(F.col(c)).isNotNull()
        for c in ("column_transforms", "primary_keys", "data_quality_expectations")
    }
    base = specs.select(
        "*",
        F.from_json(F.when(valid_json["column_transforms"], _json_text("column_transforms")), RULES_SCHEMA).alias(
            "_rules"
        ),
        F.from_json(F.when(valid_json["primary_keys"], _json_text("primary_keys")), KEYS_SCHEMA).alias("_keys"),
        F.json_object_keys(
            F.when(valid_json["data_quality_expectations"], _json_text("data_quality_expectations"))
        ).alias("_actions"),
    )
    targets = F.transform(F.coalesce(F.col("_rules"), F.array()), lambda r: r["target"])
    incomplete = F.filter(
        F.coalesce(F.col("_rules"), F.array()), lambda r: r["name"].isNull() | r["target"].isNull()
    )
    no_placeholder = F.filter(
        F.coalesce(F.col("_rules"), F.array()),
        lambda r: F.get_json_object(r["compare"], "$.normalize").isNotNull()
        & ~F.get_json_object(r["compare"], "$.normalize").rlike(r"\bvalue\b"),
    )
    known = F.array(*[F.lit(a) for a in KNOWN_ACTIONS])
    unknown_actions = F.filter(F.coalesce(F.col("_actions"), F.array()), lambda a: ~F.array_contains(known, a))
    cluster_unknown = F.filter(
        F.coalesce(F.col("cluster_by"), F.array()),
        lambda c: ~F.array_contains(F.coalesce(F.col("select_columns"), F.array()), c)
        & ~F.array_contains(targets, c),
    )
    compared = F.exists(F.coalesce(F.col("_rules"), F.array()), lambda r: _rule_compared(r["compare"]))
    bad_json_cols = F.array_compact(
        F.array(*[F.when(~ok, F.lit(c)) for c, ok in valid_json.items()])
    )
    problems = F.array(
        F.struct(F.lit("bad_json").alias("problem"), F.array_join(bad_json_cols, ",").alias("detail"),
                 (F.size(bad_json_cols) > 0).alias("hit")),
        F.struct(F.lit("rule_incomplete").alias("problem"),
                 F.to_json(incomplete).alias("detail"), (F.size(incomplete) > 0).alias("hit")),
        F.struct(F.lit("normalize_ignored").alias("problem"),
                 F.array_join(F.transform(no_placeholder, lambda r: r["target"]), ",").alias("detail"),
                 (F.size(no_placeholder) > 0).alias("hit")),
        F.struct(F.lit("cluster_unknown").alias("problem"), F.array_join(cluster_unknown, ",").alias("detail"),
                 (F.size(cluster_unknown) > 0).alias("hit")),
        F.struct(F.lit("version_blocked").alias("problem"), F.col("framework_min_version").alias("detail"),
                 (is_active() & ~version_allowed(F.col("framework_min_version"), engine_version)).alias("hit")),
        F.struct(F.lit("no_keys").alias("problem"), F.lit("no key pair").alias("detail"),
                 (is_active() & compared & (F.coalesce(F.size(F.col("_keys")), F.lit(0)) <= 0)).alias("hit")),
        F.struct(F.lit("unknown_action").alias("problem"), F.array_join(unknown_actions, ",").alias("detail"),
                 (F.size(unknown_actions) > 0).alias("hit")),
    )
    return (
        base.select("dataflow_id", F.inline(problems))
        .where("hit")
        .select("dataflow_id", "problem", "detail")
    )


# ---------------------------------------------------------------------------------------
# Entity specs collected for the jobs
# ---------------------------------------------------------------------------------------


@dataclass(frozen=True)
class ColumnRule:
    """One column rule: source name, target, SQL transform and compare options."""
    position: int
    name: str
    target: str
    type: str | None
    transform: str | None
    compare_enabled: bool
    normalize: str | None
    tolerance: float | None

    @property
    def mode(self) -> str:
        if self.tolerance is not None:
            return "tolerance"
        return "normalized" if self.normalize else "exact"


@dataclass(frozen=True)
class Expectation:
    """One quality rule: action (warn, drop or fail), name and SQL predicate."""
    action: str
    name: str
    predicate: str


@dataclass(frozen=True)
class EntitySpec:
    """Everything a job needs about one entity, collected from its spec row."""
    dataflow_id: str
    dataflow_group: str
    entity: str
    source_format: str
    source_details: dict
    target_details: dict
    select_columns: tuple
    rules: tuple
    keys: tuple  # ((source, target), ...)
    expectations: tuple
    table_properties: dict
    cluster_by: tuple
    spec_version: int | None
    min_version: str | None
    active: bool = True
    allowed: bool = True  # this engine may run the spec (version gate)

    @property
    def bronze_table(self) -> str | None:
        return self.target_details.get("bronze_table") or None

    @property
    def silver_table(self) -> str | None:
        return self.target_details.get("silver_table") or None

    @property
    def cursor_column(self) -> str | None:
        return self.source_details.get("cursor_column") or None

    def lands_bronze(self) -> bool:
        """The job itself lands bronze for table snapshots and file streams."""
        if self.source_format == "delta":
            return bool(self.source_details.get("raw_table"))
        if self.source_format == "cloudfiles":
            return bool(self.source_details.get("path"))
        return False

    def rules_for(self, action: str) -> list:
        return [e for e in self.expectations if e.action == action]

    @property
    def compared(self) -> list:
        return [r for r in self.rules if r.compare_enabled]


def load_entity_specs(
    specs: DataFrame, group: str | None = None, entity: str | None = None, include_inactive: bool = False,
    engine_version: str = ENGINE_VERSION,
) -> list[EntitySpec]:
    """Collect the specs of a group as objects, ordered by dataflow_id (spec rows are few).

    Rules, keys, expectations and the version gate come from one Spark job.
    """
    rows_df = specs if include_inactive else active_specs(specs)
    if group is not None:
        rows_df = rows_df.where(F.col("dataflow_group") == F.lit(group))
    if entity is not None:
        rows_df = rows_df.where(F.col("entity") == F.lit(entity))
    rows = (
        rows_df.select("*", rules_array().alias("_rules"), keys_array().alias("_keys"),
                       expectations_array().alias("_quality"),
                       version_allowed(F.col("framework_min_version"), engine_version).alias("_allowed"))
        .orderBy("dataflow_id")
        .collect()
    )
    if not rows:
        return []
    rules: dict = {}
    keys: dict = {}
    quality: dict = {}
    for r in rows:
        rules[r.dataflow_id] = [
            ColumnRule(i, x.name, x.target, x.type, x.transform, bool(x.compare_enabled),
                       x.normalize if has_value_placeholder(x.normalize) else None, x.tolerance)
            for i, x in enumerate(r._rules or [])
        ]
        keys[r.dataflow_id] = [(k.source, k.target) for k in (r._keys or [])]
        quality[r.dataflow_id] = [Expectation(e.action, e.rule_name, e.predicate) for e in (r._quality or [])]
    out = []
    for r in rows:
        out.append(
            EntitySpec(
                dataflow_id=r.dataflow_id,
                dataflow_group=r.dataflow_group,
                entity=r.entity,
                source_format=r.source_format,
                source_details=dict(r.source_details or {}),
                target_details=dict(r.target_details or {}),
                select_columns=tuple(r.select_columns or ()),
                rules=tuple(rules.get(r.dataflow_id, ())),
                keys=tuple(keys.get(r.dataflow_id, ())),
                expectations=tuple(quality.get(r.dataflow_id, ())),
                table_properties=dict(r.table_properties or {}),
                cluster_by=tuple(r.cluster_by or ()),
                spec_version=r.spec_version,
                min_version=r.framework_min_version,
                active=bool(r.is_active),
                allowed=bool(r._allowed),
            )
        )
    return out


def version_refusals(specs: DataFrame, group: str, engine_version: str = ENGINE_VERSION) -> list:
    """dataflow_ids of the group's active specs that need a newer engine (one small collect)."""
    gate = version_gate(specs.where(F.col("dataflow_group") == F.lit(group)), engine_version)
    return [r.dataflow_id for r in gate.where(~F.col("allowed")).select("dataflow_id").collect()]

