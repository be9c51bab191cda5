"""Profiles and sketches of landed tables: cheap, mergeable summaries for volume monitoring,
outlier rules and skew detection.

Sketch aggregates (HyperLogLog for distinct counts, the Greenwald-Khanna summary behind
``percentile_approx``, a frequent-items sketch for heavy keys) combine map-side and keep
bounded memory per group, so they cost one scan whatever the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.rules import quote_name
from strata.functions.timestamps import ISO_ZONED_PATTERN


def _q(c: str):
    return F.col(quote_name(c))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, distinct non-NULL values, and min/max in the column's own order as text.

    Nulls, minima and maxima come from one aggregation; distinct counts are exact, from the
    column values unpivoted to (column, value) and de-duplicated before counting.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [
            F.count_if(_q(c).isNull()).alias(f"n{i}"),
            F.min(_q(c)).cast("string").alias(f"lo{i}"),
            F.max(_q(c)).cast("string").alias(f"hi{i}"),
        ]
    stats = df.agg(*aggs)
    per_col = stats.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).alias("idx"), F.lit(c).alias("column_name"), F.col("_rows").alias("rows"),
                             F.col(f"n{i}").alias("nulls"), F.col(f"lo{i}").alias("min_value"),
                             F.col(f"hi{i}").alias("max_value"))
                    for i, c in enumerate(cols)
                ]
            )
        )
    )
    values = df.select(
        F.inline(F.array(*[F.struct(F.lit(i).alias("idx"), _q(c).cast("string").alias("v")) for i, c in enumerate(cols)]))
    ).where(F.col("v").isNotNull())
    distinct = values.distinct().groupBy("idx").agg(F.count(F.lit(1)).alias("distinct_values"))
    return per_col.join(distinct, "idx", "left").select(
        "column_name", "rows", "nulls", F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        "min_value", "max_value",
    )


def approx_distinct(df: DataFrame, table_name: str, columns: Sequence[str], lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog distinct-count estimates of several columns in one scan.

    DataSketches HLL sketches with 2^14 buckets (relative standard error about 0.8%); the
    sketches merge map-side and are independent of row order, so the same input gives the same
    estimate.
    """
    agg = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(_q(c), lg_config_k)).alias(f"e{i}")
                   for i, c in enumerate(columns)])
    return agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                             F.col(f"e{i}").cast("bigint").alias("estimate"))
                    for i, c in enumerate(columns)
                ]
            )
        )
    )


def approx_quantiles(df: DataFrame, value: str, group, probabilities: Sequence[float], accuracy: int = 10_000):
    """Exact row counts and approximate quantiles (actual values) of ``value`` per group."""
    q = F.percentile_approx(_q(value), list(probabilities), accuracy)
    return df.where(_q(value).isNotNull()).groupBy(group).agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))


def heavy_keys(df: DataFrame, key: str, min_share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Keys holding at least about ``min_share`` of all rows, with estimated row counts.

    A frequent-items sketch over the non-NULL keys (error a small fraction of N / ``tracked``)
    yields candidates; keys are kept from 3/4 of ``min_share`` so every key above the share is
    listed and none far below it.
    """
    top = max(1, min(tracked, int(4.0 / min_share)))
    n = F.count(F.lit(1))
    sketch = F.expr(f"approx_top_k({quote_name(key)}, {top}, {tracked})")
    agg = df.agg(n.alias("n"), sketch.alias("top"))
    return agg.select("n", F.explode("top").alias("t")).select(
        F.col("t.item").alias("account_id"), F.col("t.count").cast("bigint").alias("estimated_rows"), "n"
    ).where(F.col("account_id").isNotNull() & (F.col("estimated_rows") >= F.col("n") * (0.75 * min_share))).drop("n")


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL keys held by two or more rows, with rows and distinct full rows per key.

    Keys are counted first; only rows of repeated keys are then grouped by their full content.
    """
    k = _q(key)
    repeated = df.where(k.isNotNull()).groupBy(k.alias("_k")).agg(F.count(F.lit(1)).alias("row_count")).where(
        "row_count > 1"
    )
    rows = df.join(repeated.select(F.col("_k").alias(key)), key, "left_semi")
    distinct = rows.groupBy(*[_q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_c"))
    per_key = distinct.groupBy(k.alias("_k")).agg(F.count(F.lit(1)).alias("distinct_rows"))
    return repeated.join(per_key, "_k").select(
        F.col("_k").cast("string").alias("key_value"), "row_count", "distinct_rows"
    )


def orphan_references(child: DataFrame, ref: str, child_id: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Distinct non-NULL references that match no parent key, with rows and distinct children.

    References are aggregated first (the hot reference is combined map-side), and only one
    row per reference meets the parent keys.
    """
    refs = child.where(_q(ref).isNotNull()).groupBy(_q(ref).alias("account_id")).agg(
        F.count(F.lit(1)).alias("opportunity_rows"), F.count_distinct(_q(child_id)).alias("opportunities")
    )
    keys = parent.select(_q(parent_key).alias("account_id")).distinct()
    return refs.join(keys, "account_id", "left_anti")


SUGGESTION_ORDER = ("bigint", "double", "timestamp", "boolean", "string")
_BIGINT = r"^[+-]?[0-9]+$"
_DOUBLE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def type_checks(v):
    """Whether a text value converts to each candidate type."""
    return {
        "bigint": v.rlike(_BIGINT) & v.try_cast("bigint").isNotNull(),
        "double": v.rlike(_DOUBLE) & v.try_cast("double").isNotNull(),
        "timestamp": v.rlike(ISO_ZONED_PATTERN) & v.try_cast("timestamp").isNotNull(),
        "boolean": F.lower(v).isin("true", "false"),
    }


def suggest_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per text column, the first of bigint, double, timestamp, boolean, string that every value fits."""
    cells = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), _q(c).cast("string").alias("v")) for c in columns]))
    )
    checks = type_checks(F.col("v"))
    nonnull = F.col("v").isNotNull()
    agg = cells.groupBy("column_name").agg(
        F.count_if(nonnull).alias("values_checked"),
        *[F.coalesce(F.bool_and(F.when(nonnull, checks[t])), F.lit(False)).alias(t) for t in checks],
    )
    choice = F.lit("string")
    for t in reversed(SUGGESTION_ORDER[:-1]):
        choice = F.when(F.col(t) & (F.col("values_checked") > 0), F.lit(t)).otherwise(choice)
    names = df.sparkSession.createDataFrame([(c,) for c in columns], T.StructType([T.StructField("column_name", T.StringType())]))
    return names.join(agg, "column_name", "left").select(
        "column_name", F.coalesce(choice, F.lit("string")).alias("suggested_type"),
        F.coalesce("values_checked", F.lit(0)).cast("bigint").alias("values_checked"),
    )


def null_rate_drift(df: DataFrame, stamp: str, since, threshold: float = 0.05) -> DataFrame:
    """Per column: null rates of rows stamped after ``since`` against the earlier rows, one scan.

    ``null_rate_change`` is recent minus earlier (NULL when a side has no rows); a column is
    flagged when its null rate rose by more than ``threshold``.
    """
    recent = F.col(quote_name(stamp)) > F.lit(since)
    cols = [c for c in df.columns if c != stamp]
    aggs = [F.count_if(recent).alias("_rr"), F.count_if(~recent | recent.isNull()).alias("_er")]
    for i, c in enumerate(cols):
        aggs += [F.count_if(recent & _q(c).isNull()).alias(f"rn{i}"),
                 F.count_if((~recent | recent.isNull()) & _q(c).isNull()).alias(f"en{i}")]
    stats = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("_er").alias("earlier_rows"),
                 (F.col(f"en{i}") / F.nullif(F.col("_er"), F.lit(0))).alias("earlier_null_rate"),
                 F.col("_rr").alias("recent_rows"),
                 (F.col(f"rn{i}") / F.nullif(F.col("_rr"), F.lit(0))).alias("recent_null_rate"))
        for i, c in enumerate(cols)
    ])
    out = stats.select(F.inline(rows))
    change = F.col("recent_null_rate") - F.col("earlier_null_rate")
    return out.withColumn("null_rate_change", change).withColumn(
        "flagged", F.coalesce(change > F.lit(threshold), F.lit(False))
    )


def quantile_outliers(df: DataFrame, value: str, group, low: float = 0.01, high: float = 0.99,
                      accuracy: int = 10_000) -> DataFrame:
    """Rows whose value is negative or outside its group's [low, high] quantile band.

    Bands come from one ``percentile_approx`` aggregation (one row per group).  They are sent to the rows, which
    stay where they are: a few large groups, such as currencies, would each fill one task.  Callers pass a
    ``group`` whose bands fit in memory.
    """
    g = group.alias("_g")
    bands = df.where(_q(value).isNotNull()).groupBy(g).agg(
        F.percentile_approx(_q(value), [low, high], accuracy).alias("_b")
    ).select("_g", F.col("_b")[0].alias("lower_bound"), F.col("_b")[1].alias("upper_bound"))
    rows = df.where(_q(value).isNotNull()).withColumn("_g", group)
    j = rows.join(F.broadcast(bands), rows["_g"].eqNullSafe(bands["_g"])).drop(bands["_g"])
    reason = (F.when(_q(value) < 0, F.lit("negative"))
              .when(_q(value) < F.col("lower_bound"), F.lit("below_band"))
              .when(_q(value) > F.col("upper_bound"), F.lit("above_band")))
    return j.withColumn("reason", reason).where(F.col("reason").isNotNull())
