"""Account graph jobs: hierarchy roots and probable-duplicate clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import host_key, name_key
from strata.operators.changes import latest_per_key
from strata.operators.graph import connected_by_keys, resolve_roots
from strata.plans.changes import VERSION_ORDER
from strata.plans.workspace import Workspace


def current_accounts(ws: Workspace) -> DataFrame:
    """One current row per account id (deleted ones kept)."""
    return latest_per_key(ws.store.read("crm_account"), "Id", VERSION_ORDER)


def account_hierarchy_roots(spark, data_dir: str) -> DataFrame:
    """Each account's ultimate parent and depth, flagging cycles and broken links."""
    ws = Workspace.open(spark, data_dir, label="accounts")
    links = current_accounts(ws).select(F.col("Id").alias("id"), F.col("ParentId").alias("parent"))
    return resolve_roots(links)


def account_duplicate_clusters(spark, data_dir: str) -> DataFrame:
    """Clusters of live accounts linked by an equal normalized name or an equal website host."""
    ws = Workspace.open(spark, data_dir, label="accounts")
    live = current_accounts(ws).where(~F.col("IsDeleted"))
    keys = live.select(
        F.col("Id").alias("id"),
        F.array_compact(
            F.array(
                F.concat(F.lit("n:"), name_key(F.col("Name"))),
                F.concat(F.lit("h:"), host_key(F.col("Website"))),
            )
        ).alias("keys"),
    ).select("id", F.explode("keys").alias("key"))
    labels = connected_by_keys(keys)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size")).where("cluster_size >= 2")
    return labels.join(sizes, "label").select(
        F.col("id").alias("account_id"), F.col("label").alias("cluster_id"), F.col("cluster_size").cast("bigint")
    )
