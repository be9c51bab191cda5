"""Quality rules: warn measures, drop filters, fail blocks the write.

Every rule is measured on the same rows — the transformed rows before any drop — and a row
passes only when the predicate is true (false and NULL are violations).  All rules of an
entity are measured in one aggregation pass, or as ``observe`` metrics of the write itself so
that measuring costs no extra scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from strata.functions.rules import violated


class ExpectationFailed(Exception):
    """A fail rule is violated; nothing was published."""


def _metric_name(i: int) -> str:
    return f"_v{i}"


def violation_counts(rules: Sequence) -> list[Column]:
    """count_if(violation) per rule, named by position, plus the row count."""
    return [F.count_if(violated(r.predicate)).alias(_metric_name(i)) for i, r in enumerate(rules)] + [
        F.count(F.lit(1)).alias("_rows")
    ]


def metrics_rows(rules: Sequence, values: dict, dataflow_id: str | None = None) -> list[tuple]:
    """(dataflow_id, action, rule_name, passed, failed) rows from observed violation counts."""
    total = values["_rows"]
    out = []
    for i, r in enumerate(rules):
        failed = values[_metric_name(i)]
        out.append((dataflow_id, r.action, r.name, total - failed, failed))
    return out


METRICS_SCHEMA = "dataflow_id string, action string, rule_name string, passed bigint, failed bigint"


def rule_metrics(df: DataFrame, rules: Sequence, dataflow_id: str | None = None) -> DataFrame:
    """(dataflow_id, action, rule_name, passed, failed): one aggregation pass over ``df``."""
    if not rules:
        return df.sparkSession.createDataFrame([], METRICS_SCHEMA)
    agg = df.agg(*violation_counts(rules))
    structs = [
        F.struct(
            F.lit(r.action).alias("action"),
            F.lit(r.name).alias("rule_name"),
            (F.col("_rows") - F.col(_metric_name(i))).alias("passed"),
            F.col(_metric_name(i)).alias("failed"),
        )
        for i, r in enumerate(rules)
    ]
    return agg.select(F.lit(dataflow_id).cast("string").alias("dataflow_id"), F.inline(F.array(*structs)))


def observe_rules(df: DataFrame, rules: Sequence, name: str) -> tuple[DataFrame, Observation | None]:
    """Attach rule metrics to ``df``; they are filled in by whatever action consumes it."""
    if not rules:
        return df, None
    obs = Observation(name)
    return df.observe(obs, *violation_counts(rules)), obs


def keep_valid(df: DataFrame, drop_rules: Sequence) -> DataFrame:
    """Rows that pass every drop rule."""
    if not drop_rules:
        return df
    cond = F.lit(True)
    for r in drop_rules:
        cond = cond & F.coalesce(F.expr(r.predicate), F.lit(False))
    return df.where(cond)


def quarantined(df: DataFrame, drop_rules: Sequence) -> DataFrame:
    """Rows that break at least one drop rule, with the broken rule names sorted ascending."""
    if not drop_rules:
        return df.withColumn("failed_rules", F.array().cast("array<string>")).where(F.lit(False))
    names = F.array(*[F.when(violated(r.predicate), F.lit(r.name)) for r in drop_rules])
    failed = F.array_sort(F.array_compact(names))
    return df.withColumn("failed_rules", failed).where(F.size("failed_rules") > 0)


def fail_violations(df: DataFrame, fail_rules: Sequence) -> int:
    """Rows violating any fail rule (one aggregation; 0 without fail rules)."""
    if not fail_rules:
        return 0
    any_bad = F.lit(False)
    for r in fail_rules:
        any_bad = any_bad | violated(r.predicate)
    return df.agg(F.count_if(any_bad).alias("n")).first()["n"]


def any_fail_column(fail_rules: Sequence) -> Column:
    """True for a row that violates any of the fail rules."""
    any_bad = F.lit(False)
    for r in fail_rules:
        any_bad = any_bad | violated(r.predicate)
    return any_bad
