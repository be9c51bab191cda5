"""Jobs across both sources: partner order references matched with CRM accounts, revenue per ultimate
parent, and the erasure of deleted accounts from every layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators import changes as versions
from strata.operators.graph import resolve_roots
from strata.operators.landed import bronze_rows, is_json_object
from strata.operators.orders import latest_order_state, typed_events
from strata.operators.references import match_references
from strata.plans.accounts import current_accounts
from strata.plans.changes import DELETED, VERSION_ORDER
from strata.plans.partner import LINES, partner_spec
from strata.plans.workspace import Workspace

CROSSWALK = "partner_account_crosswalk"
ERASURES = "account_erasures"
CLOSED_ORDERS = ("cancelled", "refunded")


def partner_account_crosswalk(spark, data_dir: str) -> DataFrame:
    """Account references as the partner feed spells them, with the CRM account each one means."""
    ws = Workspace.open(spark, data_dir, label="crosswalk")
    refs = bronze_rows(ws.store.read(LINES), ["account_ref"]).where("account_ref IS NOT NULL").groupBy(
        "account_ref").agg(F.count(F.lit(1)).alias("bronze_rows"))
    matched = match_references(refs.select("account_ref"), ws.store.read("crm_account").select("Id"))
    ws.store.write(
        refs.join(matched, F.col("account_ref") == F.col("ref")).select(
            "account_ref", "match_type", "account_id", "bronze_rows"),
        CROSSWALK,
    )
    return ws.store.read(CROSSWALK)


def parent_revenue_both_sources(spark, data_dir: str) -> DataFrame:
    """Won deals and open or fulfilled partner orders per ultimate parent account and currency.

    Both sources are first summed per account and currency, so a parent with most of the revenue
    is one row per account when the accounts meet.
    """
    ws = Workspace.open(spark, data_dir, label="revenue")
    accounts = current_accounts(ws)
    currency = F.upper(F.trim("currency")).alias("currency")
    won = versions.current_rows(ws.store.read("crm_opportunity"), "Id", VERSION_ORDER, DELETED).where("IsWon")
    deals = won.select(F.col("AccountId").alias("ref"), F.col("CurrencyIsoCode").alias("currency"), "Amount").groupBy(
        "ref", currency).agg(F.count(F.lit(1)).alias("deals"), F.sum("Amount").alias("deal_amount"))
    deals = deals.join(accounts.select(F.col("Id").alias("account_id")), F.col("ref") == F.col("account_id"), "left")

    latest = latest_order_state(typed_events(ws.store.read(LINES), partner_spec(ws), drop=True))
    kept = latest.where(~F.coalesce(F.col("status").isin(*CLOSED_ORDERS), F.lit(False)))
    orders = kept.select(F.col("account_id").alias("order_ref"), "currency", "amount").groupBy("order_ref", currency).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("amount").cast("decimal(28,2)")).alias("order_amount"))
    matched = match_references(orders.select("order_ref"), accounts.select("Id"))
    orders = orders.join(matched, F.col("order_ref") == F.col("ref"), "left")

    both = deals.select("account_id", "currency", "deals", "deal_amount").unionByName(
        orders.select("account_id", "currency", "orders", "order_amount"), allowMissingColumns=True
    )
    sums = {"deals": "bigint", "deal_amount": "double", "orders": "bigint", "order_amount": "decimal(28,2)"}
    totals = [F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c) for c, kind in sums.items()]
    per_account = both.groupBy("account_id", "currency").agg(*totals)
    # an account in a cycle has no root and counts under itself
    roots = resolve_roots(accounts.select(F.col("Id").alias("id"), F.col("ParentId").alias("parent"))).select(
        "account_id", F.coalesce("root_id", "account_id").alias("root_id"))
    return per_account.join(roots, "account_id", "left").groupBy("root_id", "currency").agg(
        *totals, F.count("account_id").alias("accounts")
    ).select("root_id", "currency", "deals", "deal_amount", "orders", "order_amount", "accounts")


def erase_deleted_accounts(ws: Workspace) -> DataFrame:
    """Write every layer without the rows of accounts deleted at the source; returns the removal report.

    (account_id, table_name, rows_removed) is written before anything is removed, and the accounts
    themselves go last.  A job that stopped midway therefore finds the same accounts and its
    own report when it is run again over the same tables, and ends as if it had never stopped.
    """
    accounts, lines = ws.store.read("crm_account"), ws.store.read(LINES)
    gone = versions.latest_per_key(accounts, "Id", [*VERSION_ORDER, DELETED]).where(DELETED).select(
        F.col("Id").alias("erased_id"))
    refs = bronze_rows(lines, ["account_ref"]).select("account_ref")
    spelled = match_references(refs, accounts.select("Id")).join(gone, F.col("account_id") == F.col("erased_id")).select(
        "ref", "erased_id")
    own = gone.select(F.col("erased_id").alias("ref"), "erased_id")
    named = bronze_rows(lines, ["account_ref"], keep=lines.columns)
    layers = {  # table: (rows that name an account, the column that does, spellings of erased accounts)
        "landed_files": (named, "account_ref", spelled),
        "opportunity_silver": (ws.store.read("opportunity_silver"), "account_id", own),
        "crm_opportunity": (ws.store.read("crm_opportunity"), "AccountId", own),
        "crm_account": (accounts, "Id", own),
    }
    if ws.store.properties(ERASURES).get("state") != "open":
        report = None
        for name, (rows, column, erased) in layers.items():
            counts = rows.groupBy(F.col(column).alias("ref")).agg(F.count(F.lit(1)).alias("n")).join(erased, "ref").groupBy(
                F.col("erased_id").alias("account_id"), F.lit(name).alias("table_name")
            ).agg(F.sum("n").alias("rows_removed"))
            report = counts if report is None else report.unionByName(counts)
        ws.store.write(report, ERASURES, properties={"state": "open"})
    for name, (rows, column, erased) in layers.items():
        left = rows.join(erased.select("ref"), F.col(column) == F.col("ref"), "left_anti")
        if name == "landed_files":
            # lines that give no bronze row name no account and stay
            left = left.select(lines.columns).unionByName(lines.where(~F.coalesce(is_json_object(F.col("line")), F.lit(False))))
        ws.store.write(left, name)
    ws.store.set_properties(ERASURES, {"state": "done"})
    return ws.store.read(ERASURES)


def deleted_account_erasure(spark, data_dir: str) -> DataFrame:
    """Erase accounts deleted at the source from all layers and report what was removed."""
    return erase_deleted_accounts(Workspace.open(spark, data_dir, label="erasure"))
