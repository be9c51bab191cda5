"""Graph questions over account links, answered with iterative joins and aggregations.

* Hierarchy roots: pointer jumping over parent links.  Every round each unresolved account
  jumps to its pointer's pointer, so a chain of length L resolves in about log2(L) rounds;
  accounts still unresolved after log2(N) + 2 rounds lie on or lead into a cycle.
* Duplicate clusters: every match key ties its accounts to the least one (a grouped aggregation,
  combined map-side, so a key shared by a huge group is cheap), and the components of these ties
  are found by turning them into stars, in logarithmically many rounds.  No pairs of accounts
  are ever formed.

Each round's state is checkpointed to the session's checkpoint folder to cut the lineage.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import cut_lineage


def resolve_roots(links: DataFrame) -> DataFrame:
    """(account_id, root_id, depth, status) from (id, parent) rows, one per id.

    status ``ok``: the first account reached with no parent is the root; ``broken``: a parent
    names no account, the root is the last existing account reached; ``cycle``: the path
    revisits an account (root and depth NULL).
    """
    ids = links.select(F.col("id").alias("pid"))
    init = links.join(ids, F.col("parent") == F.col("pid"), "left").select(
        "id",
        F.when(F.col("parent").isNull() | F.col("pid").isNull(), F.col("id")).otherwise(F.col("parent")).alias("anc"),
        F.when(F.col("parent").isNull() | F.col("pid").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        (F.col("parent").isNull() | F.col("pid").isNull()).alias("done"),
        F.when(F.col("parent").isNull(), F.lit("ok")).when(F.col("pid").isNull(), F.lit("broken")).alias("status"),
    )
    state = cut_lineage(init)
    n = state.count()
    rounds = 0
    limit = int(math.ceil(math.log2(max(n, 2)))) + 2
    while rounds < limit and state.where(~F.col("done")).limit(1).count() > 0:
        hop = state.select(
            F.col("id").alias("h_id"), F.col("anc").alias("h_anc"), F.col("dist").alias("h_dist"),
            F.col("done").alias("h_done"), F.col("status").alias("h_status"),
        )
        moving = state.where(~F.col("done")).join(hop, F.col("anc") == F.col("h_id"), "left").select(
            "id", F.col("h_anc").alias("anc"), (F.col("dist") + F.col("h_dist")).alias("dist"),
            F.col("h_done").alias("done"), F.col("h_status").alias("status"),
        )
        state = cut_lineage(state.where("done").unionByName(moving))
        rounds += 1
    return state.select(
        F.col("id").alias("account_id"),
        F.when(F.col("done"), F.col("anc")).alias("root_id"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
        F.when(F.col("done"), F.col("status")).otherwise(F.lit("cycle")).alias("status"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, label) where label is the least id of the id's component; input rows are edges (u, v).

    Alternates two steps until the edges are stars around each component's least id: every id's
    larger neighbours move to its least neighbour, then its smaller ones do.  The rounds grow with the
    logarithm of the graph, not with the length of its chains, and no id's neighbours are gathered.
    """
    found = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct()
    before = None
    while True:
        found = cut_lineage(found)
        state = found.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        both = found.unionAll(found.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        upper = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        lower = upper.groupBy("u").agg(F.min("v").alias("m"))
        moved = upper.join(lower, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        found = moved.unionAll(lower.select("u", F.col("m").alias("v"))).distinct()
    roots = found.select(F.col("v").alias("id"), F.col("v").alias("label")).distinct()
    return found.select(F.col("u").alias("id"), F.col("v").alias("label")).unionAll(roots)


def connected_by_keys(memberships: DataFrame) -> DataFrame:
    """(id, label) where label is the least id of the id's component; input rows are (id, key).

    Two ids are connected when they share a key, transitively.  Each key ties its ids to their
    least one, so no pairs of ids are formed.
    """
    rows = cut_lineage(memberships.select("id", "key").distinct())
    hubs = rows.groupBy("key").agg(F.min("id").alias("hub"))
    labels = connected_components(rows.join(hubs, "key").select(F.col("id").alias("u"), F.col("hub").alias("v")))
    ids = rows.select("id").distinct()
    return ids.join(labels, "id", "left").select("id", F.coalesce("label", "id").alias("label"))
