"""Jobs whose results are estimates or open in form: checked against exact answers,
brute force or held-out accuracy."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from strata.operators import anomaly
from strata.operators import profile as prof
from strata.operators.spec import load_entity_specs
from strata.plans import ingest, profiling
from tests.helpers import rule, spec_row, specs_frame

RUN_DDL = ("run_id string, source string, entity string, trigger_type string, bronze_table string, "
           "silver_table string, bronze_count bigint, silver_count bigint, state string, started_at timestamp, "
           "finished_at timestamp, detail string")


def test_anomaly_model_finds_planted_anomalies_in_held_out_runs(spark):
    # made-up run history: steady growth and durations, with planted jumps in the held-out part
    rnd = random.Random(1)
    rows, planted = [], set()
    t0 = dt.datetime(2025, 1, 1)
    for entity in ("a", "b"):
        count = 1000
        for i in range(200):
            count += rnd.randint(5, 15)
            shown, secs = count, rnd.uniform(100, 140)
            if i >= 170 and i % 9 == 0:
                shown, secs = (count * 3, secs) if i % 2 else (count, secs * 8)
                planted.add(f"{entity}-{i}")
            start = t0 + dt.timedelta(days=i)
            rows.append((f"{entity}-{i}", "src", entity, "schedule", "b", "s", shown, shown, "succeeded", start,
                         start + dt.timedelta(seconds=secs), None))
    feats = anomaly.run_features(spark.createDataFrame(rows, RUN_DDL))
    cut = t0 + dt.timedelta(days=160)
    model = anomaly.fit(feats.where(F.col("started_at") < F.lit(cut)))
    scored = anomaly.score(feats.where(F.col("started_at") >= F.lit(cut)), model).collect()
    flagged = {r.run_id for r in scored if r.is_anomaly}
    assert planted <= flagged
    normal = [r for r in scored if r.run_id not in planted]
    false_alarms = [r.run_id for r in normal if r.is_anomaly and not any(
        r.run_id == f"{p.split('-')[0]}-{int(p.split('-')[1]) + 1}" for p in planted)]
    assert len(false_alarms) <= 0.05 * len(normal)  # the run after a jump may step back; nothing else


def test_sketches_against_exact_counts(spark, sf01):
    opp = spark.read.parquet(f"{sf01}/crm_opportunity.parquet")
    est = {(r.table_name, r.column_name): r.estimate for r in profiling.approx_distinct_keys(spark, sf01).collect()}
    for col in ("Id", "AccountId", "OwnerId"):
        exact = opp.select(col).where(F.col(col).isNotNull()).distinct().count()
        assert abs(est[("crm_opportunity", col)] - exact) <= 0.05 * exact
    rows = [r.AccountId for r in opp.select("AccountId").collect()]
    n = len(rows)
    counts = Counter(a for a in rows if a is not None)
    heavy = {r.account_id: r.estimated_rows for r in profiling.approx_heavy_accounts(spark, sf01).collect()}
    assert {a for a, c in counts.items() if c >= 0.01 * n} <= set(heavy)
    assert all(counts[a] >= 0.005 * n and abs(counts[a] - e) <= 0.005 * n for a, e in heavy.items())
    amounts = {}
    for r in opp.select("CurrencyIsoCode", "Amount").where("Amount IS NOT NULL").collect():
        amounts.setdefault(r.CurrencyIsoCode.strip().upper(), []).append(r.Amount)
    for r in profiling.approx_amount_quantiles(spark, sf01).collect():
        values = sorted(amounts[r.currency])
        assert r.rows == len(values)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(i - q * len(values)) for i in ranks) <= 0.01 * len(values) + 1


def test_type_suggestions_against_brute_force(spark):
    cols = ["a", "b", "c", "d", "e", "f"]
    rows = [("1", "1.5", "2024-01-01T00:00:00Z", "TRUE", None, "x"),
            ("-20", "2", "2024-01-01 10:00:00.5+02:00", "false", None, "[1]"),
            ("99999999999999999999", "3e2", "2024-01-01T10:00", "true", None, "1")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    got = {r.column_name: (r.suggested_type, r.values_checked) for r in prof.suggest_types(df, cols).collect()}
    assert got == {"a": ("double", 3), "b": ("double", 3), "c": ("timestamp", 3), "d": ("boolean", 3),
                   "e": ("string", 0), "f": ("string", 3)}


def test_clustered_layout_gives_disjoint_ordered_file_ranges(spark):
    inputs = tempfile.mkdtemp(prefix="inputs-", dir="/tmp")
    specs_frame(spark, spec_row("df-1", group="g", entity="t", source_format="delta",
                                source_details={"raw_table": "raw"}, select_columns=["k", "v"],
                                rules=[rule("k", "key"), rule("v", "value", type_="int")], cluster_by=["k", "key"])
                ).write.parquet(f"{inputs}/dataflow_spec.parquet")
    spark.range(20000).select(F.format_string("k%05d", (F.col("id") * 7919) % 20000).alias("k"),
                              F.col("id").cast("int").alias("v")).repartition(8).write.parquet(f"{inputs}/raw.parquet")
    ws = ingest.Workspace.open(spark, inputs)
    # at test size AQE would coalesce the range partitions into one file
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ingest.ingest_group(ws, "g")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for name, col in (("t_bronze", "k"), ("t_silver", "key")):
        ranges = sorted((r.lo, r.hi) for r in ws.store.read(name).groupBy(F.col("_metadata.file_path")).agg(
            F.min(col).alias("lo"), F.max(col).alias("hi")).collect())
        assert len(ranges) > 1
        assert all(prev[1] < nxt[0] for prev, nxt in zip(ranges, ranges[1:]))
        assert ws.store.read(name).count() == 20000
