"""Matching account references, as other systems spell them, with known account ids."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def loose(text: Column) -> Column:
    """The text without outer spaces and with ASCII letters in lower case."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def match_references(refs: DataFrame, ids: DataFrame) -> DataFrame:
    """(ref, match_type, account_id) per distinct non-NULL reference; both inputs have one text column.

    ``exact``: the reference is an id; ``normalized``: exactly one id equals it apart from outer spaces
    and letter case; ``ambiguous``: several do; ``none``: no id does.
    """
    refs = refs.toDF("ref").where("ref IS NOT NULL").distinct()
    known = ids.toDF("id").where("id IS NOT NULL").distinct()
    near = known.groupBy(loose(F.col("id")).alias("near_key")).agg(
        F.count(F.lit(1)).alias("near_ids"), F.min("id").alias("near_id")
    )
    found = refs.join(known, F.col("ref") == F.col("id"), "left").join(near, loose(F.col("ref")) == F.col("near_key"), "left")
    kind = (
        F.when(F.col("id").isNotNull(), "exact").when(F.col("near_ids") == 1, "normalized")
        .when(F.col("near_ids") > 1, "ambiguous").otherwise("none")
    )
    return found.select("ref", kind.alias("match_type"), F.coalesce("id", F.when(F.col("near_ids") == 1, F.col("near_id"))).alias("account_id"))
