"""Jobs across both sources, checked against plain Python over the results they build on."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from strata.operators.references import match_references
from strata.plans import accounts, changes, crosswalk, partner
from strata.plans.workspace import Workspace


def test_references_match_exactly_then_loosely(spark):
    refs = spark.createDataFrame([("aB",), (" AB ",), ("ab",), ("x1 ",), ("",), ("none",), (None,), ("aB",)], "r string")
    ids = spark.createDataFrame([("aB",), ("Ab",), ("X1",), ("X1",), (None,)], "i string")
    got = {r.ref: (r.match_type, r.account_id) for r in match_references(refs, ids).collect()}
    assert got == {"aB": ("exact", "aB"), " AB ": ("ambiguous", None), "ab": ("ambiguous", None),
                   "x1 ": ("normalized", "X1"), "": ("none", None), "none": ("none", None)}


def test_parent_revenue_adds_up_account_by_account(spark, sf001):
    root = {r.account_id: r.root_id or r.account_id for r in accounts.account_hierarchy_roots(spark, sf001).collect()}
    loose = defaultdict(list)
    for known in root:
        loose[known.strip(" ").lower()].append(known)
    expected = defaultdict(lambda: [0, 0.0, 0, 0.0, set()])

    def add(account, currency, at, amount):
        row = expected[(root.get(account), currency and currency.strip(" ").upper())]
        row[at] += 1
        row[at + 1] += float(amount or 0)
        row[4] |= {account} & set(root)

    for r in changes.opportunity_current_snapshot(spark, sf001).where("IsWon").collect():
        add(r.AccountId, r.CurrencyIsoCode, 0, r.Amount)
    for r in partner.partner_orders_latest(spark, sf001).collect():
        if r.status not in crosswalk.CLOSED_ORDERS:
            near = loose.get((r.account_id or "").strip(" ").lower(), [])
            add(r.account_id if r.account_id in root else near[0] if len(near) == 1 else None, r.currency, 2, r.amount)
    got = crosswalk.parent_revenue_both_sources(spark, sf001).collect()
    assert {(r.root_id, r.currency): (r.deals, round(r.deal_amount, 2), r.orders, round(float(r.order_amount), 2), r.accounts)
            for r in got} == {k: (a, round(b, 2), c, round(d, 2), len(e)) for k, (a, b, c, d, e) in expected.items()}
    assert len(got) == len(expected)


def test_erasure_removes_what_it_reports_and_can_be_repeated(spark, sf001, monkeypatch):
    tables = ("crm_account", "crm_opportunity", "opportunity_silver", "landed_files")
    ws = Workspace.open(spark, sf001)
    before = {t: ws.store.read(t).count() for t in tables}
    write = ws.store.write

    def stops_at_opportunities(df, name, *args, **kw):
        if name == "crm_opportunity":
            raise RuntimeError("stopped midway")
        return write(df, name, *args, **kw)

    monkeypatch.setattr(ws.store, "write", stops_at_opportunities)
    try:
        crosswalk.erase_deleted_accounts(ws)
    except RuntimeError:
        pass
    again = Workspace.open(spark, sf001, root=ws.store.root)
    report = crosswalk.erase_deleted_accounts(again)
    removed = {r.table_name: r.n for r in report.groupBy("table_name").agg(F.sum("rows_removed").alias("n")).collect()}
    assert removed and removed["crm_account"] > 0 and report.where("rows_removed < 1").count() == 0
    assert {t: again.store.read(t).count() + removed.get(t, 0) for t in tables} == before
    gone = {r.account_id for r in report.collect()}
    assert not gone & {r.Id for r in again.store.read("crm_account").select("Id").collect()}
