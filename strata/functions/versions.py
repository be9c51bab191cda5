"""Engine-version gate as Spark expressions.

A version text is trimmed, split on dots and cut to its first three parts, each read as an
integer; if any kept part is not an integer the whole version reads as 0.0.0 (so ``2.0.0-rc1``
passes every gate).  Tuples compare element by element without padding, a shorter equal prefix
being smaller, which is Spark's own array ordering.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def version_parts(text: Column) -> Column:
    """array<int> of the first three dot parts, or [0, 0, 0] when any part is not an integer."""
    parts = F.slice(F.split(F.trim(text), r"\."), 1, 3)
    ints = F.transform(parts, lambda p: F.when(F.trim(p).rlike(r"^[+-]?[0-9]+$"), F.trim(p).try_cast("int")))
    bad = F.exists(ints, lambda p: p.isNull())
    return F.when(bad, F.array(F.lit(0), F.lit(0), F.lit(0))).otherwise(ints)


def engine_parts(engine_version: str) -> Column:
    """The running engine's version as a literal array, read by the same rule as spec versions."""
    parts = []
    for p in engine_version.strip().split(".")[:3]:
        try:
            parts.append(int(p))
        except ValueError:
            return F.array(F.lit(0), F.lit(0), F.lit(0))
    return F.array(*[F.lit(p) for p in parts])


def version_allowed(min_version: Column, engine_version: str) -> Column:
    """True when the spec may run on ``engine_version``; NULL or blank minimums always may."""
    blank = min_version.isNull() | (F.trim(min_version) == "")
    return blank | (version_parts(min_version) <= engine_parts(engine_version))
