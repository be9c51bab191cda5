"""Ingest: land bronze and build silver for every active entity of a source group.

Per group: report tombstoned specs, refuse the whole group before any write when an active
spec needs a newer engine, then per entity (in dataflow_id order)

* land bronze — a full snapshot of ``raw_table`` for ``delta`` specs, an incremental file
  stream for ``cloudfiles`` specs — or read the bronze that another system landed;
* build silver — column rules, then quality rules measured on the transformed rows before any
  drop; silver is written only if no fail rule is violated, so a failing update leaves the previous
  silver current (one scan of bronze);
* stamp both tables with the spec's properties overridden by provenance keys, and lay each out
  by the ``cluster_by`` columns it has.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import GENERATOR
from strata.operators.quality import METRICS_SCHEMA, ExpectationFailed, keep_valid, rule_metrics
from strata.operators.spec import EntitySpec, active_specs, load_entity_specs, spec_status
from strata.operators.transform import apply_rules, select_contract
from strata.plans.workspace import Workspace, new_id, now_utc
from strata.sources.catalog import cluster_rows
from strata.sources.landing import table_as_landing
from strata.session import evaluated_once
from strata.streaming.bronze import land_file_stream

PROVENANCE_KEYS = ("generated_by", "pf.dataflow_id", "pf.spec_version", "pf.framework_version", "pf.env")
QUALITY_LOG = "quality_metrics"
TOMBSTONE_LOG = "tombstone_report"
VERSION_BATCHES = 10**15  # more micro-batches than one version of a table can have


class VersionBlocked(Exception):
    """An active spec of the group needs a newer engine; nothing was written."""


class ClusterColumnError(Exception):
    """A cluster column is in neither layer."""


def provenance(spec: EntitySpec, engine_version: str, environment: str) -> dict:
    """The spec's table properties with the provenance keys overriding them."""
    props = dict(spec.table_properties)
    props.update(
        {
            "generated_by": GENERATOR,
            "pf.dataflow_id": spec.dataflow_id,
            "pf.spec_version": None if spec.spec_version is None else str(spec.spec_version),
            "pf.framework_version": engine_version,
            "pf.env": environment,
        }
    )
    return props


def table_provenance(specs: DataFrame, engine_version: str, environment: str = "dev") -> DataFrame:
    """(table_name, prop_key, prop_value) for every table the ingest job writes, from the spec rows."""
    prov = F.create_map(
        F.lit("generated_by"), F.lit(GENERATOR),
        F.lit("pf.dataflow_id"), F.col("dataflow_id"),
        F.lit("pf.spec_version"), F.col("spec_version").cast("string"),
        F.lit("pf.framework_version"), F.lit(engine_version),
        F.lit("pf.env"), F.lit(environment),
    )
    keys = F.array(*[F.lit(k) for k in PROVENANCE_KEYS])
    own = F.map_filter(
        F.coalesce(F.col("table_properties"), F.create_map().cast("map<string,string>")),
        lambda k, v: ~F.array_contains(keys, k),
    )
    props = F.map_concat(own, prov)
    lands = ((F.col("source_format") == "delta") & (F.trim(F.col("source_details")["raw_table"]) != "")) | (
        (F.col("source_format") == "cloudfiles") & (F.trim(F.col("source_details")["path"]) != "")
    )
    tables = F.array_compact(
        F.array(
            F.col("target_details")["silver_table"],
            F.when(F.coalesce(lands, F.lit(False)), F.col("target_details")["bronze_table"]),
        )
    )
    return (
        active_specs(specs)
        .select(F.explode(tables).alias("table_name"), props.alias("p"))
        .select("table_name", F.explode("p").alias("prop_key", "prop_value"))
    )


def layer_clustering(spec: EntitySpec, bronze_cols: list, silver_cols: list) -> tuple[list, list]:
    """One cluster list serves both layers: each layer takes the listed columns it has."""
    b = [c for c in spec.cluster_by if c in bronze_cols]
    s = [c for c in spec.cluster_by if c in silver_cols]
    stray = [c for c in spec.cluster_by if c not in bronze_cols and c not in silver_cols]
    if stray:
        raise ClusterColumnError(f"{spec.entity}: cluster columns in neither layer: {stray}")
    return b, s


@dataclass
class EntityOutcome:
    """What ingesting one entity did: tables, whether bronze was landed, row counts, state."""
    dataflow_id: str
    entity: str
    bronze_table: str | None
    silver_table: str | None
    bronze_landed: bool
    bronze_rows: int | None
    silver_rows: int | None
    state: str
    detail: str | None = None


def land_snapshot(ws: Workspace, spec: EntitySpec) -> DataFrame:
    """Overwrite bronze with the whole raw table narrowed to the contract columns."""
    raw = ws.store.read(spec.source_details["raw_table"])
    bronze = select_contract(raw, spec.select_columns)
    bronze_cluster, _ = layer_clustering(spec, bronze.columns, [r.target for r in spec.rules])
    ws.store.write(
        bronze, spec.bronze_table, cluster_by=bronze_cluster,
        properties=provenance(spec, ws.engine_version, ws.environment),
    )
    return ws.store.read(spec.bronze_table)


def land_files(ws: Workspace, spec: EntitySpec) -> DataFrame:
    """Append newly arrived files under the spec's path to bronze; malformed lines go to quarantine."""
    spec_path = spec.source_details["path"]
    land_file_stream(
        ws.spark,
        ws.store,
        ws.landing_path(spec_path),
        spec.bronze_table,
        spec.select_columns,
        ws.checkpoint_dir(spec.bronze_table),
        file_format=ws.landing_format(spec_path, spec.source_details.get("file_format")),
        quarantine_table=f"{spec.bronze_table}_quarantine",
        logical_root=spec_path,
        properties=provenance(spec, ws.engine_version, ws.environment),
    )
    return ws.store.read(spec.bronze_table)


def build_silver(
    ws: Workspace, spec: EntitySpec, bronze: DataFrame, run_id: str | None = None,
    publish: Callable[[DataFrame, list], None] | None = None,
) -> DataFrame:
    """Transform, measure every rule before drops, and write silver unless a fail rule is violated.

    ``publish(rows, cluster columns)`` writes silver if it isn't to be replaced as a whole.

    Bronze is read and transformed once: the rules are measured on the kept rows, and nothing is written when a
    fail rule is hit.  Returns the per-rule metrics (dataflow_id, action, rule_name, passed, failed), which are also
    appended to the quality log.
    """
    if not spec.rules:
        raise ValueError(f"{spec.entity}: no column rules, so silver would have no columns")
    _, silver_cluster = layer_clustering(spec, list(bronze.columns), [r.target for r in spec.rules])
    with evaluated_once(apply_rules(bronze, spec.rules)) as transformed:
        found = [tuple(m) for m in rule_metrics(transformed, list(spec.expectations), spec.dataflow_id).collect()]
        metrics = ws.spark.createDataFrame(found, METRICS_SCHEMA)
        if found:
            logged = metrics.select(F.lit(run_id).cast("string").alias("run_id"), "*", F.lit(now_utc()).alias("measured_at"))
            ws.store.append(logged, QUALITY_LOG)
        violated = [(rule, failed) for _, action, rule, _, failed in found if action == "fail" and failed > 0]
        if violated:
            raise ExpectationFailed(f"{spec.entity}: fail rules violated: {violated}")
        silver = keep_valid(transformed, spec.rules_for("drop"))
        if publish is not None:
            publish(silver, silver_cluster)
        else:
            ws.store.write(silver, spec.silver_table, cluster_by=silver_cluster,
                           properties=provenance(spec, ws.engine_version, ws.environment), kept=True)
    return metrics


def refresh_silver(ws: Workspace, spec: EntitySpec, run_id: str | None = None) -> DataFrame:
    """Bring silver up to date with its bronze; returns the metrics of the rows that it read.

    Streamed bronze only ever grows.  As long as neither the spec nor the bronze table was replaced, only micro-batches that
    silver lacks are transformed and added, so the metrics of all refreshes add up to those of a full build.
    Otherwise silver is built anew.
    """
    bronze = ws.store.current(spec.bronze_table)
    if bronze is None or bronze.operation != "stream":
        return build_silver(ws, spec, ws.store.read(spec.bronze_table), run_id)
    silver, props = ws.store.current(spec.silver_table), provenance(spec, ws.engine_version, ws.environment)
    first = bronze.version * VERSION_BATCHES  # silver's batches tell which version of bronze they cover, and how far
    covered = [b - first - 1 for b in ws.store.committed_batches(spec.silver_table)]
    grows = (silver is not None and silver.operation == "stream" and silver.properties == props
             and all(-1 <= b < VERSION_BATCHES - 1 for b in covered))
    new = sorted(b for b in ws.store.committed_batches(spec.bronze_table) if not grows or b > max(covered))
    if not new:
        return ws.spark.createDataFrame([], METRICS_SCHEMA)

    def add(rows: DataFrame, cluster: list) -> None:
        ws.store.write_batch(cluster_rows(rows, cluster) if cluster else rows, spec.silver_table, first + new[-1] + 1, props,
                             cluster_by=cluster, restart=not grows)

    return build_silver(ws, spec, ws.store.read_batches(spec.bronze_table, new), run_id, publish=add)


def ingest_entity(ws: Workspace, spec: EntitySpec, run_id: str | None = None) -> EntityOutcome:
    """Land (or read) one entity's bronze and build its silver."""
    landed = spec.lands_bronze()
    if spec.source_format == "delta" and landed:
        land_snapshot(ws, spec)
    elif spec.source_format == "cloudfiles" and landed:
        land_files(ws, spec)
    refresh_silver(ws, spec, run_id)
    if ws.database:
        for name in [spec.bronze_table] * landed + [spec.silver_table]:
            ws.store.register(name, ws.database)
    return EntityOutcome(
        spec.dataflow_id, spec.entity, spec.bronze_table, spec.silver_table, landed,
        ws.store.read(spec.bronze_table).count(), ws.store.read(spec.silver_table).count(), "succeeded",
    )


def report_tombstones(ws: Workspace, group: str, run_id: str | None) -> list:
    """Append the group's tombstoned specs to the tombstone report; returns their ids."""
    status = spec_status(ws.specs(), group)
    dead = status.where(~F.col("active")).select("dataflow_group", "dataflow_id", "entity")
    rows = dead.collect()
    if rows:
        ws.store.append(
            dead.select(F.lit(run_id).cast("string").alias("run_id"), "*", F.lit(now_utc()).alias("reported_at")),
            TOMBSTONE_LOG,
        )
    return [r.dataflow_id for r in rows]


def ingest_group(ws: Workspace, group: str, run_id: str | None = None, stop_on_error: bool = True) -> list:
    """Ingest every active entity of ``group``; returns one :class:`EntityOutcome` per entity."""
    run_id = run_id or new_id()
    group_specs = load_entity_specs(ws.specs(), group, engine_version=ws.engine_version)
    refused = [s.dataflow_id for s in group_specs if not s.allowed]
    if refused:
        raise VersionBlocked(f"group {group!r} needs a newer engine than {ws.engine_version}: {refused}")
    report_tombstones(ws, group, run_id)
    outcomes = []
    for spec in group_specs:
        try:
            outcomes.append(ingest_entity(ws, spec, run_id))
        except Exception as exc:
            # an entity that cannot be built is recorded; the others still run
            if stop_on_error:
                raise
            outcomes.append(
                EntityOutcome(spec.dataflow_id, spec.entity, spec.bronze_table, spec.silver_table,
                              spec.lands_bronze(), None, None, "failed", str(exc)[:300])
            )
    return outcomes


OUTCOME_SCHEMA = (
    "dataflow_id string, entity string, bronze_table string, silver_table string, "
    "bronze_landed boolean, bronze_rows bigint, silver_rows bigint"
)


def outcomes_frame(ws: Workspace, outcomes: list) -> DataFrame:
    """Entity outcomes as a DataFrame."""
    rows = [
        (o.dataflow_id, o.entity, o.bronze_table, o.silver_table, o.bronze_landed, o.bronze_rows, o.silver_rows)
        for o in outcomes
    ]
    return ws.spark.createDataFrame(rows, OUTCOME_SCHEMA)


def ingest_all_groups(ws: Workspace, run_id: str | None = None) -> DataFrame:
    """Run every group independently; (dataflow_group, active_entities, outcome) per group."""
    run_id = run_id or new_id()
    specs = ws.specs()
    groups = specs.groupBy("dataflow_group").agg(
        F.count_if(F.coalesce(F.col("is_active"), F.lit(False))).cast("int").alias("active_entities")
    ).orderBy("dataflow_group").collect()
    rows = []
    for g in groups:
        if g.active_entities == 0:
            outcome = "idle"
        else:
            try:
                results = ingest_group(ws, g.dataflow_group, run_id, stop_on_error=False)
                outcome = "failed" if any(o.state == "failed" for o in results) else "succeeded"
            except VersionBlocked:
                outcome = "blocked"
        rows.append((g.dataflow_group, g.active_entities, outcome))
    return ws.spark.createDataFrame(rows, "dataflow_group string, active_entities int, outcome string")


def land_lines_batch(ws: Workspace, spec: EntitySpec, lines: DataFrame) -> DataFrame:
    """Land a file-fed entity's bronze in one batch from a table of landed lines (a backfill).

    Produces the same rows as the file stream over the same files: one bronze row per JSON
    object line, malformed lines to the quarantine table.
    """
    from strata.operators.landed import bronze_rows, malformed_lines

    props = provenance(spec, ws.engine_version, ws.environment)
    bronze = bronze_rows(lines, spec.select_columns)
    bronze_cluster, _ = layer_clustering(spec, bronze.columns, [r.target for r in spec.rules])
    ws.store.write(bronze, spec.bronze_table, cluster_by=bronze_cluster, properties=props)
    ws.store.write(malformed_lines(lines), f"{spec.bronze_table}_quarantine")
    return ws.store.read(spec.bronze_table)


# ---------------------------------------------------------------------------------------
# Jobs over a folder of given tables
# ---------------------------------------------------------------------------------------


def _spec(ws: Workspace, group: str, entity: str) -> EntitySpec:
    found = load_entity_specs(ws.specs(), group, entity)
    if not found:
        raise LookupError(f"no active {entity!r} in {group!r}")
    return found[0]


def partner_bronze(ws: Workspace) -> DataFrame:
    """Partner order bronze landed in batch from the table of landed lines."""
    return land_lines_batch(ws, _spec(ws, "partner_feed", "partner_orders"), ws.store.read("landed_files"))


def ingest_crm_core_group(spark, data_dir: str) -> DataFrame:
    """Gate, land owned bronze and build every active crm_core entity's silver."""
    ws = Workspace.open(spark, data_dir, label="ingest")
    return outcomes_frame(ws, ingest_group(ws, "crm_core"))


def account_bronze_snapshot(spark, data_dir: str) -> DataFrame:
    """The account raw table landed as bronze, narrowed to the contract columns."""
    ws = Workspace.open(spark, data_dir, label="ingest")
    return land_snapshot(ws, _spec(ws, "crm_core", "account"))


def account_silver_refresh(spark, data_dir: str) -> DataFrame:
    """Account silver built from a fresh bronze snapshot under the spec's rules."""
    ws = Workspace.open(spark, data_dir, label="ingest")
    spec = _spec(ws, "crm_core", "account")
    build_silver(ws, spec, land_snapshot(ws, spec))
    return ws.store.read(spec.silver_table)


def opportunity_silver_refresh(spark, data_dir: str) -> DataFrame:
    """Opportunity silver rebuilt from the externally landed bronze."""
    ws = Workspace.open(spark, data_dir, label="ingest")
    spec = _spec(ws, "crm_core", "opportunity")
    build_silver(ws, spec, ws.store.read(spec.bronze_table))
    return ws.store.read(spec.silver_table)


def partner_orders_silver_refresh(spark, data_dir: str) -> DataFrame:
    """Partner order silver from bronze landed out of the landed lines."""
    ws = Workspace.open(spark, data_dir, label="ingest")
    spec = _spec(ws, "partner_feed", "partner_orders")
    build_silver(ws, spec, partner_bronze(ws))
    return ws.store.read(spec.silver_table)


def contract_select_opportunity(spark, data_dir: str) -> DataFrame:
    """Opportunity raw rows projected onto the contract columns, as bronze landing does."""
    ws = Workspace.open(spark, data_dir, label="ingest")
    spec = _spec(ws, "crm_core", "opportunity")
    return select_contract(ws.store.read("crm_opportunity"), spec.select_columns)


def _transformed_bronze(ws: Workspace, spec: EntitySpec) -> DataFrame:
    """The rows each entity's rules see: its bronze as the ingest job would read or land it."""
    if spec.source_format == "delta" and spec.lands_bronze():
        bronze = select_contract(ws.store.read(spec.source_details["raw_table"]), spec.select_columns)
    elif spec.source_format == "cloudfiles" and spec.lands_bronze():
        from strata.operators.landed import bronze_rows

        bronze = bronze_rows(ws.store.read("landed_files"), spec.select_columns)
    else:
        bronze = ws.store.read(spec.bronze_table)
    return apply_rules(bronze, spec.rules)


QUALITY_GROUPS = ("crm_core", "partner_feed")


def expect_rule_metrics(spark, data_dir: str) -> DataFrame:
    """Passed and violating rows of every quality rule of every active entity, before drops."""
    from strata.operators.quality import rule_metrics

    ws = Workspace.open(spark, data_dir, label="quality")
    frames = []
    for group in QUALITY_GROUPS:
        for spec in load_entity_specs(ws.specs(), group):
            frames.append(rule_metrics(_transformed_bronze(ws, spec), list(spec.expectations), spec.dataflow_id))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def expect_fail_gate(spark, data_dir: str) -> DataFrame:
    """Whether each active entity's silver update may be written, given its fail rules."""
    from strata.operators.quality import any_fail_column

    ws = Workspace.open(spark, data_dir, label="quality")
    frames = []
    for group in QUALITY_GROUPS:
        for spec in load_entity_specs(ws.specs(), group):
            fail = spec.rules_for("fail")
            rows = _transformed_bronze(ws, spec).agg(F.count_if(any_fail_column(fail)).alias("violations"))
            frames.append(
                rows.select(
                    F.lit(spec.dataflow_id).alias("dataflow_id"), F.lit(spec.entity).alias("entity"),
                    F.lit(len(fail)).cast("int").alias("fail_rules"),
                    F.col("violations").cast("bigint").alias("violations"),
                    (F.col("violations") > 0).alias("blocked"),
                )
            )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def quality_quarantine_opportunity(spark, data_dir: str) -> DataFrame:
    """Opportunity rows the drop rules remove, with the rules each broke; kept beside silver."""
    from strata.operators.quality import quarantined

    ws = Workspace.open(spark, data_dir, label="quality")
    spec = _spec(ws, "crm_core", "opportunity")
    rows = quarantined(apply_rules(ws.store.read(spec.bronze_table), spec.rules), spec.rules_for("drop"))
    name = f"{spec.silver_table}_quarantine"
    ws.store.write(rows, name, properties=provenance(spec, ws.engine_version, ws.environment))
    return ws.store.read(name)


def clustered_write(spark, data_dir: str) -> DataFrame:
    """Write crm_core bronze and silver laid out by the cluster columns; report each file's range.

    One row per written file: table, cluster column, rows and the least and greatest value
    of the first cluster column in that file — narrow, ordered ranges are what let readers
    skip files.
    """
    ws = Workspace.open(spark, data_dir, label="ingest")
    outcomes = ingest_group(ws, "crm_core")
    frames = []
    for o in outcomes:
        for name in (o.bronze_table, o.silver_table):
            head = ws.store.current(name)
            if head is None or not head.cluster_by:
                continue
            first = head.cluster_by[0]
            df = ws.store.read(name)
            frames.append(
                df.groupBy(F.col("_metadata.file_path").alias("file_path")).agg(
                    F.count(F.lit(1)).alias("rows"),
                    F.min(F.col(f"`{first}`")).cast("string").alias("min_value"),
                    F.max(F.col(f"`{first}`")).cast("string").alias("max_value"),
                ).select(F.lit(name).alias("table_name"), F.lit(",".join(head.cluster_by)).alias("cluster_by"),
                         "file_path", "rows", "min_value", "max_value")
            )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def open_with_landed_lines(spark, data_dir: str, label: str = "ingest") -> Workspace:
    """A workspace whose partner order files arrive through the given table of landed lines."""
    ws = Workspace.open(spark, data_dir, label=label)
    path = _spec(ws, "partner_feed", "partner_orders").source_details["path"]
    ws.landing_roots[path] = table_as_landing(ws.store.input_path("landed_files"))
    ws.landing_formats[path] = "lines"
    return ws


def ingest_given_groups(spark, data_dir: str) -> DataFrame:
    """Ingest every group of the given specs and report each group's outcome."""
    return ingest_all_groups(open_with_landed_lines(spark, data_dir))
