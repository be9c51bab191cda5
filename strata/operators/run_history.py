"""Analytics over the run log (``ingestion_runs``): latest state, health, durations, growth,
volume outliers and freshness.  Exact repeated log rows count once everywhere.

Per-entity choices use ``max(struct(...))`` aggregations, which combine map-side, rather than
sorting every row of an entity in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.timestamps import seconds_between

ENTITY = ["source", "entity"]


def latest_run(runs: DataFrame) -> DataFrame:
    """Per (source, entity) the row with the greatest started_at, finished_at, run_id."""
    order = ["started_at", "finished_at", "run_id"]
    rest = ["state", "trigger_type", "bronze_count", "silver_count", "detail"]
    best = runs.distinct().groupBy(*ENTITY).agg(F.max(F.struct(*order, *rest)).alias("m"))
    return best.select(*ENTITY, "m.run_id", "m.state", "m.trigger_type", "m.started_at", "m.finished_at",
                       "m.bronze_count", "m.silver_count", "m.detail")


def failure_summary(runs: DataFrame) -> DataFrame:
    """Runs, failed runs, failure rate and first/last failure per (source, entity)."""
    failed = F.col("state") == "failed"
    per_run = runs.distinct().groupBy(*ENTITY, "run_id").agg(
        F.max(failed).alias("failed"),
        F.min(F.when(failed, F.col("started_at"))).alias("first_fail"),
        F.max(F.when(failed, F.col("started_at"))).alias("last_fail"),
    )
    return per_run.groupBy(*ENTITY).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if("failed").alias("failed_runs"),
        F.min("first_fail").alias("first_failure_at"),
        F.max("last_fail").alias("last_failure_at"),
    ).select(
        *ENTITY, "runs", "failed_runs", (F.col("failed_runs") / F.col("runs")).alias("failure_rate"),
        "first_failure_at", "last_failure_at",
    )


def duration_by_month(runs: DataFrame) -> DataFrame:
    """Runs, mean and maximum duration per entity and UTC month of the start."""
    dur = seconds_between(F.col("finished_at"), F.col("started_at"))
    month = F.trunc(F.to_date("started_at"), "month")
    return runs.distinct().groupBy(*ENTITY, month.alias("month")).agg(
        F.count(F.lit(1)).alias("runs"), F.avg(dur).alias("mean_seconds"), F.max(dur).alias("max_seconds")
    )


def succeeded_with_counts(runs: DataFrame) -> DataFrame:
    """Succeeded runs that counted their bronze."""
    return runs.where((F.col("state") == "succeeded") & F.col("bronze_count").isNotNull())


def daily_growth(runs: DataFrame) -> DataFrame:
    """Per entity and UTC day the day's last succeeded counts, and the change from the previous day."""
    day = F.to_date("started_at")
    last = succeeded_with_counts(runs).groupBy(*ENTITY, day.alias("day")).agg(
        F.max(F.struct("started_at", "finished_at", "run_id", "bronze_count", "silver_count")).alias("m")
    )
    w = Window.partitionBy(*ENTITY).orderBy("day")
    return last.select(*ENTITY, "day", "m.bronze_count", "m.silver_count").withColumn(
        "bronze_delta", F.col("bronze_count") - F.lag("bronze_count").over(w)
    )


def volume_outliers(runs: DataFrame, window: int = 10, sigmas: float = 3.0) -> DataFrame:
    """Runs whose bronze count leaves the band of the previous ``window`` runs of the entity."""
    rows = succeeded_with_counts(runs).distinct()
    w = Window.partitionBy(*ENTITY).orderBy("started_at", "run_id").rowsBetween(-window, -1)
    x = F.col("bronze_count").cast("double")
    scored = rows.select(
        *ENTITY, "run_id", "started_at", "bronze_count",
        F.count(F.lit(1)).over(w).alias("_n"), F.avg(x).over(w).alias("trailing_mean"),
        F.stddev_pop(x).over(w).alias("trailing_stddev"),
    )
    dev = F.abs(x - F.col("trailing_mean"))
    flagged = (F.col("_n") >= window) & (
        ((F.col("trailing_stddev") == 0) & (dev > 0)) | (dev > F.lit(sigmas) * F.col("trailing_stddev"))
    )
    return scored.where(flagged).drop("_n")


def freshness(runs: DataFrame, entities: DataFrame, as_of: Column) -> DataFrame:
    """Per (dataflow_group, entity): last succeeded finish at or before ``as_of`` and hours since."""
    ok = runs.where((F.col("state") == "succeeded") & (F.col("finished_at") <= as_of)).groupBy(*ENTITY).agg(
        F.max("finished_at").alias("last_success_at")
    )
    j = entities.join(
        ok, (entities["dataflow_group"] == ok["source"]) & (entities["entity"] == ok["entity"]), "left"
    )
    return j.select(
        entities["dataflow_group"], entities["entity"], "last_success_at",
        (seconds_between(as_of, F.col("last_success_at")) / 3600.0).alias("hours_since"),
    )


def rule_history(metrics: DataFrame) -> DataFrame:
    """Each quality rule's pass rate per run, next to the run before that logged the rule.

    A run that found no rows has no rate.  ``starts_failing`` marks violations right after a run without any.
    """
    rule = [*ENTITY, "action", "rule_name"]
    order = Window.partitionBy(*rule).orderBy("logged_at", "run_id")
    rated = metrics.select("run_id", *rule, "logged_at", "passed", "failed").distinct().withColumn(
        "pass_rate", F.try_divide("passed", F.col("passed") + F.col("failed"))
    )
    return rated.select(
        "*", F.lag("pass_rate").over(order).alias("previous_pass_rate"),
        F.coalesce((F.col("failed") > 0) & (F.lag("failed").over(order) == 0), F.lit(False)).alias("starts_failing"),
    )


def rate_trend(results: DataFrame) -> DataFrame:
    """Each entity's reconciliation rates next to those of its result before; ``dropped`` if any is lower."""
    rates = ["key_match_rate", "row_match_rate", "attr_match_rate"]
    order = Window.partitionBy("entity").orderBy("created_at", "recon_id")
    trend = results.distinct().select(
        "recon_id", "entity", "created_at", *rates, *[F.lag(r).over(order).alias(f"previous_{r}") for r in rates]
    )
    lower = [F.coalesce(F.col(r) < F.col(f"previous_{r}"), F.lit(False)) for r in rates]
    return trend.withColumn("dropped", lower[0] | lower[1] | lower[2])
