"""Partner order events: sessions, watermarks, lines and de-duplication against brute force."""

from __future__ import annotations

import datetime as dt
import random

T0 = dt.datetime(2025, 3, 1, 23, 40)


def _split(evs):
    out, cur = [], [evs[0]]
    for prev, nxt in zip(evs, evs[1:]):
        if nxt[0] - prev[0] > dt.timedelta(minutes=30):
            out.append(cur)
            cur = []
        cur.append(nxt)
    out.append(cur)
    return out


def test_quantile_outliers_flag_exactly_the_rows_outside_their_band(spark):
    from pyspark.sql import functions as F

    from strata.operators.profile import quantile_outliers

    rnd = random.Random(2)
    rows = [(f"o{i}", rnd.choice(["usd", "EUR ", None]), rnd.choice([None, -5.0] + [float(rnd.randrange(10000))] * 8))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "Id string, cur string, Amount double")
    out = quantile_outliers(df, "Amount", F.upper(F.trim(F.col("cur")))).collect()
    flagged = {r.Id for r in out}
    bands = {r._g: (r.lower_bound, r.upper_bound) for r in out}
    for g, (lo, hi) in bands.items():
        values = sorted(a for _, c, a in rows if a is not None and (c.strip().upper() if c else None) == g)
        for q, v in ((0.01, lo), (0.99, hi)):
            assert v in values and abs(values.index(v) - q * len(values)) <= 0.01 * len(values) + 1
        for i, c, a in rows:
            if a is not None and (c.strip().upper() if c else None) == g:
                assert (i in flagged) == (a < 0 or a < lo or a > hi)


def test_rows_of_one_large_group_stay_spread_over_the_tasks(spark):
    from pyspark.sql import functions as F

    from strata.operators.profile import quantile_outliers

    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")  # as for tables of which Spark expects large results
    try:
        df = spark.range(0, 8000, 1, 8).select(
            F.concat(F.lit("currency "), F.floor(F.col("id") / 8000)).alias("cur"),
            F.when(F.col("id") % 100 == 0, -1.0).otherwise(1.0).alias("Amount"),
        )
        out = quantile_outliers(df, "Amount", F.col("cur")).groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted(r["count"] for r in out) == [10] * 8


def test_file_copies_against_brute_force(spark):
    from strata.operators.landed import file_copies

    base = ['{"a":1}', '{"a":2}', "", '{"a":3}']
    files = {
        "f1": (T0, base),
        "f2": (T0 + dt.timedelta(hours=1), base),                        # exact copy
        "f3": (T0 + dt.timedelta(hours=2), base[:3] + ['{"a":4}']),      # near copy
        "f4": (T0 + dt.timedelta(hours=3), list(reversed(base))),        # same lines, other order
        "f5": (T0 + dt.timedelta(hours=4), base),                        # second copy
        "f0": (T0 - dt.timedelta(hours=1), ['{"b":1}']),
    }
    rows = [(p, at, i + 1, line) for p, (at, ls) in files.items() for i, line in enumerate(ls)]
    df = spark.createDataFrame(rows, "file_path string, file_modified_at timestamp, line_no int, line string")
    got = {r.file_path: (r.original_file_path, r.lines, r.redelivered_after_seconds) for r in file_copies(df).collect()}
    assert got == {"f2": ("f1", 4, 3600.0), "f5": ("f1", 4, 4 * 3600.0)}
