"""Versions of landed records: current rows, type-2 history, change feeds and merges.

Source systems land every update of a record as a new row.  "Current" is the row with the
greatest modification stamp per key, chosen with a ``max(struct(stamp, tie-breaks, rest))``
aggregation: it combines map-side, so a key with a huge number of versions never has to be
sorted or held in one task.  Merges rewrite the target as a new table version (merge in place
on plain Parquet), reading the current version while writing the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.rules import quote_name
from strata.operators.quality import keep_valid
from strata.operators.sequence import with_next
from strata.operators.transform import apply_rules


def _q(c: str):
    return F.col(quote_name(c))


def latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per non-NULL key: the greatest ``order`` columns, remaining columns breaking ties."""
    rest = [c for c in df.columns if c != key and c not in order]
    best = df.where(_q(key).isNotNull()).groupBy(_q(key).alias(key)).agg(
        F.max(F.struct(*[_q(c) for c in order], *[_q(c) for c in rest])).alias("_m")
    )
    return best.select(_q(key), *[F.col("_m")[c].alias(c) for c in order + rest]).select(
        *[_q(c) for c in df.columns]
    )


def current_rows(df: DataFrame, key: str, order: Sequence[str], deleted: str | None = None) -> DataFrame:
    """Latest version per key, leaving out keys whose latest version is deleted."""
    latest = latest_per_key(df, key, order)
    if deleted:
        latest = latest.where(~F.coalesce(_q(deleted), F.lit(False)))
    return latest


def scd2_history(df: DataFrame, key: str, stamp: str, columns: Sequence[str]) -> DataFrame:
    """One row per distinct version: validity interval [stamp, next stamp) and a current flag.

    The next stamp comes from :func:`~strata.operators.sequence.with_next` (bucketed, so a
    record with a huge number of versions is not sorted in one task).

    Rows of a key with an equal stamp are one version (so exact repeats count once); the
    version's values come from the greatest of its rows.
    """
    versions = (
        df.where(_q(key).isNotNull())
        .groupBy(_q(key).alias(key), _q(stamp).alias(stamp))
        .agg(F.max(F.struct(*[_q(c) for c in columns])).alias("_m"))
    )
    flat = versions.select(_q(key), _q(stamp).alias("valid_from"), *[F.col("_m")[c].alias(c) for c in columns])
    timed = with_next(flat.where(F.col("valid_from").isNotNull()), key, ["valid_from"], ["valid_from"])
    untimed = flat.where(F.col("valid_from").isNull()).select(
        "*", F.lit(None).cast("timestamp").alias("next_valid_from"), F.lit(False).alias("has_next")
    )
    return timed.unionByName(untimed).select(
        _q(key), "valid_from", F.col("next_valid_from").alias("valid_to"), (~F.col("has_next")).alias("is_current"),
        *[_q(c) for c in columns],
    )


def silver_upserts(current: DataFrame, rules: Sequence, deleted: str, drop_rules: Sequence) -> tuple:
    """Current versions in silver columns: (rows to upsert, every source key with its deleted flag)."""
    shaped = apply_rules(current, rules, keep=[deleted])
    keep = keep_valid(shaped.where(~F.coalesce(_q(deleted), F.lit(False))), drop_rules).drop(deleted)
    return keep, shaped


def merge_into(target: DataFrame, upserts: DataFrame, source_keys: DataFrame, key: str) -> DataFrame:
    """Target rows whose key the source does not hold (unchanged, repeats kept) plus the upserts.

    Keys held by the source but deleted or dropped there disappear from the target.
    """
    untouched = target.join(source_keys.select(_q(key)).distinct(), key, "left_anti")
    return untouched.unionByName(upserts.select(*target.columns))


def change_feed(current_silver: DataFrame, silver: DataFrame, key: str, deleted: str) -> DataFrame:
    """(key, change) that would bring ``silver`` up to date with the current versions.

    insert: current, not deleted, absent from silver; delete: in silver with the latest
    version deleted or the key absent from the source; update: in both, not deleted, and
    some silver row differs from the current row in a non-key column (NULL equals NULL).
    """
    value_cols = [c for c in silver.columns if c != key]
    cur = current_silver.select(*[_q(c).alias(f"c_{c}") for c in [key, *value_cols]], F.col(deleted).alias("_del"))
    differs = F.lit(False)
    for c in value_cols:
        differs = differs | ~_q(c).eqNullSafe(F.col(f"c_{c}"))
    per_key = (
        silver.join(cur, _q(key) == F.col(f"c_{key}"), "left")
        .groupBy(_q(key).alias("s_key"))
        .agg(F.max(differs).alias("_differs"), F.max(F.col(f"c_{key}").isNotNull()).alias("_in_source"))
    )
    both = cur.join(per_key, F.col(f"c_{key}") == F.col("s_key"), "full_outer")
    change = (
        F.when(F.col("s_key").isNull() & ~F.col("_del"), F.lit("insert"))
        .when(F.col("s_key").isNotNull() & (F.col(f"c_{key}").isNull() | F.col("_del")), F.lit("delete"))
        .when(F.col("s_key").isNotNull() & ~F.col("_del") & F.col("_differs"), F.lit("update"))
    )
    return both.select(F.coalesce(F.col("s_key"), F.col(f"c_{key}")).alias(key), change.alias("change")).where(
        F.col("change").isNotNull()
    )
