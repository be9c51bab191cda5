"""A per-entity model of normal run volume and duration, and anomaly scores for runs.

The model is robust location and spread per (source, entity): the median and the median
absolute deviation (MAD) of the log volume step (change of ``log1p(bronze_count)`` since the
previous run) and of log duration, learned with
``percentile_approx`` sketches so that memory stays bounded however long the history is.  A run
scores ``0.6745 * |x - median| / MAD`` per feature (the robust z-score, comparable to a
standard score under normality); its anomaly score is the larger of the two, and a run is
anomalous above ``threshold`` (3.5 by convention).  When the MAD is 0, any departure from the
median scores as infinitely far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.timestamps import seconds_between

ENTITY = ["source", "entity"]
ACCURACY = 10_000


def run_features(runs: DataFrame) -> DataFrame:
    """Per run: log change of the bronze total since the entity's previous counted run, and log duration.

    Bronze counts are table totals that grow with the table, so the volume feature is the step
    from the previous run rather than the level.
    """
    rows = runs.distinct()
    prev = Window.partitionBy(*ENTITY).orderBy("started_at", "run_id")
    counted = F.when(F.col("bronze_count").isNotNull(), F.log1p(F.col("bronze_count").cast("double")))
    return rows.select(
        *ENTITY, "run_id", "started_at", "state", "bronze_count",
        seconds_between(F.col("finished_at"), F.col("started_at")).alias("duration_seconds"),
        (counted - F.last(counted, ignorenulls=True).over(prev.rowsBetween(Window.unboundedPreceding, -1))).alias(
            "_vol"
        ),
        F.log1p(F.greatest(seconds_between(F.col("finished_at"), F.col("started_at")), F.lit(0.0))).alias("_dur"),
    )


def fit(features: DataFrame) -> DataFrame:
    """Medians and MADs of volume and duration per entity, from succeeded runs."""
    ok = features.where(F.col("state") == "succeeded")
    med = ok.groupBy(*ENTITY).agg(
        F.percentile_approx("_vol", 0.5, ACCURACY).alias("vol_median"),
        F.percentile_approx("_dur", 0.5, ACCURACY).alias("dur_median"),
        F.count(F.lit(1)).alias("training_runs"),
    )
    dev = ok.join(med, ENTITY).groupBy(*ENTITY).agg(
        F.percentile_approx(F.abs(F.col("_vol") - F.col("vol_median")), 0.5, ACCURACY).alias("vol_mad"),
        F.percentile_approx(F.abs(F.col("_dur") - F.col("dur_median")), 0.5, ACCURACY).alias("dur_mad"),
    )
    return med.join(dev, ENTITY)


def _robust_z(x: Column, median: Column, mad: Column) -> Column:
    gap = F.abs(x - median)
    return F.when(x.isNull() | median.isNull(), F.lit(None).cast("double")).when(
        mad > 0, F.lit(0.6745) * gap / mad
    ).when(gap > 0, F.lit(float("inf"))).otherwise(F.lit(0.0))


def score(features: DataFrame, model: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Robust z-scores of volume step and duration for every run against its entity's model."""
    j = features.join(model, ENTITY, "left")
    vol = _robust_z(F.col("_vol"), F.col("vol_median"), F.col("vol_mad"))
    dur = _robust_z(F.col("_dur"), F.col("dur_median"), F.col("dur_mad"))
    worst = F.greatest(vol, dur)
    return j.select(
        *ENTITY, "run_id", "started_at", "state", "bronze_count", "duration_seconds",
        vol.alias("volume_score"), dur.alias("duration_score"), worst.alias("anomaly_score"),
        F.coalesce(worst > F.lit(threshold), F.lit(False)).alias("is_anomaly"),
    )
