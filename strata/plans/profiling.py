"""Profiling jobs over the landed CRM tables and the partner feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators import profile as ops
from strata.plans.workspace import Workspace

QUANTILES = (0.25, 0.5, 0.75, 0.99)
DISTINCT_COLUMNS = {
    "crm_opportunity": ["Id", "AccountId", "OwnerId"],
    "crm_account": ["Id", "ParentId"],
    "opportunity_silver": ["opportunity_id", "account_id"],
}


def column_profile_opportunity(spark, data_dir: str) -> DataFrame:
    """Nulls, distinct values, minimum and maximum of every opportunity bronze column."""
    ws = Workspace.open(spark, data_dir, label="profile")
    return ops.column_profile(ws.store.read("crm_opportunity"))


def approx_distinct_keys(spark, data_dir: str) -> DataFrame:
    """HyperLogLog distinct-count estimates of the key and reference columns."""
    ws = Workspace.open(spark, data_dir, label="profile")
    frames = [ops.approx_distinct(ws.store.read(t), t, cols) for t, cols in DISTINCT_COLUMNS.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def approx_amount_quantiles(spark, data_dir: str) -> DataFrame:
    """Quartiles and the 99th percentile of opportunity amounts per currency."""
    ws = Workspace.open(spark, data_dir, label="profile")
    cur = F.upper(F.trim(F.col("CurrencyIsoCode"))).alias("currency")
    q = ops.approx_quantiles(ws.store.read("crm_opportunity"), "Amount", cur, QUANTILES)
    return q.select(
        "currency", F.col("rows").cast("bigint"),
        *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])],
    )


def approx_heavy_accounts(spark, data_dir: str) -> DataFrame:
    """Accounts owning about 1% or more of opportunity rows, from a frequent-items sketch."""
    ws = Workspace.open(spark, data_dir, label="profile")
    return ops.heavy_keys(ws.store.read("crm_opportunity"), "AccountId", 0.01)


def duplicate_key_report(spark, data_dir: str) -> DataFrame:
    """Business keys held by more than one row in each crm_core bronze table."""
    ws = Workspace.open(spark, data_dir, label="profile")
    opp = ops.duplicate_keys(ws.store.read("crm_opportunity"), "Id").select(F.lit("opportunity").alias("entity"), "*")
    acc = ops.duplicate_keys(ws.store.read("crm_account"), "Id").select(F.lit("account").alias("entity"), "*")
    return opp.unionByName(acc)


def opportunity_orphan_accounts(spark, data_dir: str) -> DataFrame:
    """Opportunity account references that resolve to no landed account."""
    ws = Workspace.open(spark, data_dir, label="profile")
    return ops.orphan_references(ws.store.read("crm_opportunity"), "AccountId", "Id", ws.store.read("crm_account"), "Id")


def silver_column_type_suggestions(spark, data_dir: str) -> DataFrame:
    """A target type per text column of the partner bronze, from every value seen."""
    from strata.operators.landed import bronze_rows
    from strata.operators.spec import load_entity_specs

    ws = Workspace.open(spark, data_dir, label="profile")
    spec = load_entity_specs(ws.specs(), "partner_feed", "partner_orders")[0]
    bronze = bronze_rows(ws.store.read("landed_files"), spec.select_columns)
    return ops.suggest_types(bronze, list(spec.select_columns))


def column_null_drift_opportunity(spark, data_dir: str, window_days: int = 30, threshold: float = 0.05) -> DataFrame:
    """Null rates of every opportunity column in the last ``window_days`` of SystemModstamp
    against the earlier rows; flags columns whose null rate rose by more than ``threshold``."""
    import datetime as _dt

    ws = Workspace.open(spark, data_dir, label="profile")
    rows = ws.store.read("crm_opportunity")
    latest = rows.agg(F.max("SystemModstamp")).first()[0]
    since = (latest or _dt.datetime(1970, 1, 1)) - _dt.timedelta(days=window_days)
    return ops.null_rate_drift(rows, "SystemModstamp", since, threshold)


def opportunity_amount_outliers(spark, data_dir: str) -> DataFrame:
    """Opportunity rows with a negative amount or one outside its currency's 1st-99th percentile band."""
    ws = Workspace.open(spark, data_dir, label="profile")
    cur = F.upper(F.trim(F.col("CurrencyIsoCode")))
    out = ops.quantile_outliers(ws.store.read("crm_opportunity"), "Amount", cur)
    return out.select(F.col("Id").alias("opportunity_id"), "SystemModstamp", F.col("_g").alias("currency"),
                      F.col("Amount").alias("amount"), "lower_bound", "upper_bound", "reason")
