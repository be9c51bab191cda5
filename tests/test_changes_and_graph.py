"""Record versions, merges and the account graph, checked against brute force."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
import unicodedata

from strata.operators import changes as ops
from strata.operators.graph import connected_by_keys, resolve_roots
from strata.plans import accounts, changes
from strata.plans.workspace import Workspace

T0 = dt.datetime(2025, 1, 1)


def test_latest_per_key_and_scd2(spark):
    rows = [("a", T0, 1, "x"), ("a", T0 + dt.timedelta(hours=1), 2, "y"), ("a", T0 + dt.timedelta(hours=1), 2, "y"),
            ("b", T0, 5, "z"), (None, T0, 0, "n")]
    df = spark.createDataFrame(rows, "Id string, SystemModstamp timestamp, v int, s string")
    latest = {r.Id: (r.v, r.s) for r in ops.latest_per_key(df, "Id", ["SystemModstamp"]).collect()}
    assert latest == {"a": (2, "y"), "b": (5, "z")}
    hist = sorted((r.Id, r.valid_from, r.valid_to, r.is_current, r.v)
                  for r in ops.scd2_history(df, "Id", "SystemModstamp", ["v", "s"]).collect())
    assert hist == [("a", T0, T0 + dt.timedelta(hours=1), False, 1), ("a", T0 + dt.timedelta(hours=1), None, True, 2),
                    ("b", T0, None, True, 5)]


def _opportunities(rnd, n_ids, n_rows, start):
    rows = []
    for _ in range(n_rows):
        i = rnd.randrange(n_ids)
        at = start + dt.timedelta(days=rnd.randrange(200), seconds=rnd.randrange(86400))
        rows.append((f"006{i:05d}", rnd.random() < 0.1, rnd.choice([None, "001A", "001B"]), f"n{i}", "Stage",
                     float(rnd.randrange(1000)), "usd", 10.0, dt.date(2025, 1, 1), False, False, None, None, "005",
                     at, at, at))
    return rows


OPP_DDL = ("Id string, IsDeleted boolean, AccountId string, Name string, StageName string, Amount double, "
           "CurrencyIsoCode string, Probability double, CloseDate date, IsWon boolean, IsClosed boolean, "
           "LeadSource string, Description string, OwnerId string, CreatedDate timestamp, "
           "LastModifiedDate timestamp, SystemModstamp timestamp")


def test_backfill_in_slices_equals_one_merge_for_any_slice_length(spark, sf001):
    rnd = random.Random(11)
    inputs = tempfile.mkdtemp(prefix="inputs-", dir="/tmp")
    spark.read.parquet(f"{sf001}/dataflow_spec.parquet").write.parquet(f"{inputs}/dataflow_spec.parquet")
    opp = spark.createDataFrame(_opportunities(rnd, 40, 300, T0), OPP_DDL)
    opp.write.parquet(f"{inputs}/crm_opportunity.parquet")
    silver_ddl = ("opportunity_id string, account_id string, opportunity_name string, stage string, amount double, "
                  "currency string, probability int, close_date date, is_won boolean, modified_at timestamp")
    silver = spark.createDataFrame([("006" + f"{i:05d}", "001Z", "old", "S", 1.0, "EUR", 5, dt.date(2024, 1, 1), True,
                                     T0) for i in range(0, 60, 3)], silver_ddl)
    silver.write.parquet(f"{inputs}/opportunity_silver.parquet")
    mark = T0 + dt.timedelta(days=50)
    spark.createDataFrame([("crm_core", "opportunity", "SystemModstamp", mark.strftime("%Y-%m-%d %H:%M:%S"), "r", T0)],
                          "source string, entity string, cursor_column string, last_value string, "
                          "last_run_id string, updated_at timestamp").write.parquet(f"{inputs}/watermarks.parquet")
    ws = Workspace.open(spark, inputs)
    spec = changes._spec(ws, "crm_core", "opportunity")
    after = ws.store.read("crm_opportunity").where(f"SystemModstamp > timestamp'{mark}'")
    expected = sorted(tuple(r) for r in changes.merge_current_versions(ws, spec, after, silver).collect())
    for days in (7, 30, 365):
        got = sorted(tuple(r) for r in changes.opportunity_cursor_backfill(spark, inputs, slice_days=days).collect())
        assert got == expected, days


def test_change_feed_against_brute_force(spark):
    cur = spark.createDataFrame([("a", 1, False), ("b", 2, False), ("c", 3, True), ("e", 9, False)],
                                "k string, v int, IsDeleted boolean")
    silver = spark.createDataFrame([("a", 1), ("b", 5), ("b", 2), ("c", 3), ("d", 4)], "k string, v int")
    got = {r.k: r.change for r in ops.change_feed(cur, silver, "k", "IsDeleted").collect()}
    assert got == {"b": "update", "c": "delete", "d": "delete", "e": "insert"}


def _roots_brute(links):
    parent = dict(links)
    out = {}
    for start in parent:
        node, depth, seen = start, 0, {start}
        while True:
            p = parent[node]
            if p is None:
                out[start] = (node, depth, "ok")
                break
            if p not in parent:
                out[start] = (node, depth, "broken")
                break
            if p in seen:
                out[start] = (None, None, "cycle")
                break
            seen.add(p)
            node, depth = p, depth + 1
    return out


def test_hierarchy_roots_against_brute_force(spark):
    rnd = random.Random(5)
    links = [(f"a{i}", None if i < 5 else f"a{rnd.randrange(i)}") for i in range(120)]
    links += [("c1", "c2"), ("c2", "c1"), ("c3", "c1"), ("s", "s"), ("b1", "ghost"), ("b2", "b1"),
              ("chain0", None)] + [(f"chain{i}", f"chain{i - 1}") for i in range(1, 40)]
    df = spark.createDataFrame(links, "id string, parent string")
    got = {r.account_id: (r.root_id, r.depth, r.status) for r in resolve_roots(df).collect()}
    assert got == _roots_brute(links)


def _clusters_brute(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, key in pairs:
        parent.setdefault(a, a)
        parent.setdefault(("k", key), ("k", key))
        ra, rk = find(a), find(("k", key))
        if ra != rk:
            parent[ra] = rk
    groups = {}
    for a, _ in pairs:
        groups.setdefault(find(a), set()).add(a)
    return {a: min(g) for g in groups.values() for a in g}


def test_connected_by_keys_against_union_find(spark):
    rnd = random.Random(9)
    pairs = sorted({(f"id{rnd.randrange(300):03d}", f"k{rnd.randrange(250)}") for _ in range(400)})
    got = {r.id: r.label for r in connected_by_keys(spark.createDataFrame(pairs, "id string, key string")).collect()}
    assert got == _clusters_brute(pairs)


def test_duplicate_clusters_normalize_names_and_hosts(spark, sf001):
    # made-up accounts for the test
    names = ["Acme Corp", "  ACME   corp ", "Ａｃｍｅ Corp", "Straße GmbH", "STRASSE GmbH", "Other", "Solo"]
    sites = [None, None, None, "https://www.strasse.example/x", "http://strasse.example", "", "HTTP://WWW.SOLO.EX"]
    rows = [(f"001{i}", False, n, None, None, None, None, None, w, None, "005", T0, T0, T0)
            for i, (n, w) in enumerate(zip(names, sites))]
    rows.append(("001X", True, "Acme Corp", None, None, None, None, None, None, None, "005", T0, T0, T0))
    ddl = ("Id string, IsDeleted boolean, Name string, ParentId string, Industry string, BillingCountry string, "
           "AnnualRevenue double, NumberOfEmployees int, Website string, Rating string, OwnerId string, "
           "CreatedDate timestamp, LastModifiedDate timestamp, SystemModstamp timestamp")
    inputs = tempfile.mkdtemp(prefix="inputs-", dir="/tmp")
    spark.createDataFrame(rows, ddl).write.parquet(f"{inputs}/crm_account.parquet")
    got = {r.account_id: (r.cluster_id, r.cluster_size)
           for r in accounts.account_duplicate_clusters(spark, inputs).collect()}
    key = " ".join(unicodedata.normalize("NFKC", "Straße GmbH").casefold().split())
    assert key == " ".join(unicodedata.normalize("NFKC", "STRASSE GmbH").casefold().split())
    assert got == {"0010": ("0010", 3), "0011": ("0010", 3), "0012": ("0010", 3),
                   "0013": ("0013", 2), "0014": ("0013", 2)}


def test_connected_by_keys_on_a_long_chain(spark):
    # a chain of 200 ids where each consecutive pair shares one key
    pairs = [(f"id{i:04d}", f"k{i}") for i in range(200)] + [(f"id{i + 1:04d}", f"k{i}") for i in range(199)]
    pairs += [("lone", "solo")]
    got = {r.id: r.label for r in connected_by_keys(spark.createDataFrame(pairs, "id string, key string")).collect()}
    assert got == _clusters_brute(pairs)


def test_silver_merge_is_idempotent(spark, sf001):
    ws = Workspace.open(spark, sf001)
    spec = changes._spec(ws, "crm_core", "opportunity")
    bronze = ws.store.read(spec.bronze_table)
    first = changes.merge_current_versions(ws, spec, bronze, ws.store.read(spec.silver_table))
    ws.store.write(first, spec.silver_table)
    once = sorted(tuple(r) for r in ws.store.read(spec.silver_table).collect())
    again = changes.merge_current_versions(ws, spec, bronze, ws.store.read(spec.silver_table))
    ws.store.write(again, spec.silver_table)
    assert sorted(tuple(r) for r in ws.store.read(spec.silver_table).collect()) == once


def test_backfill_restart_resumes_from_the_stored_mark(spark, sf001):
    root = tempfile.mkdtemp(prefix="backfill-", dir="/tmp")
    first = sorted(tuple(r) for r in changes.opportunity_cursor_backfill(spark, sf001, root=root).collect())
    ws = Workspace.open(spark, sf001, root=root)
    logged = ws.store.read(changes.MARK_LOG).count()
    mark = changes.stored_mark(ws, "crm_core", "opportunity")
    latest = ws.store.read("crm_opportunity").agg({"SystemModstamp": "max"}).first()[0]
    assert mark[1] == latest  # the mark ends at the newest row
    again = sorted(tuple(r) for r in changes.opportunity_cursor_backfill(spark, sf001, root=root).collect())
    assert again == first and ws.store.read(changes.MARK_LOG).count() == logged > 0
