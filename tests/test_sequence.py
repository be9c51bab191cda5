"""Next row in order within a key, against a plain per-key sort."""

from __future__ import annotations

import datetime as dt
import random

from strata.operators.sequence import with_next


def test_with_next_matches_a_per_key_sort(spark):
    rnd = random.Random(12)
    t0 = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(3000):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randrange(50)}"
        at = t0 + dt.timedelta(minutes=rnd.choice([0, 1, 59, 60, 61, 600, 6000]) * rnd.randrange(30))
        rows.append((key, at, i, f"s{rnd.randrange(5)}"))
    df = spark.createDataFrame(rows, "k string, t timestamp, tie int, v string")
    got = {r.tie: (r.next_v, r.has_next) for r in with_next(df, "k", ["t", "tie"], ["v"], bucket_seconds=3600).collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        for a, b in zip(ordered, ordered[1:] + [None]):
            expected[a[2]] = (b[3] if b else None, b is not None)
    assert got == expected
