"""Bronze projection and the bronze -> silver column rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.rules import quote_name, source_sql


class ContractError(Exception):
    """A contract column is absent from the source."""


def select_contract(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the contract columns in contract order; an empty contract keeps every column.

    Works on batch and streaming DataFrames alike; an absent column fails before any write.
    """
    if not columns:
        return df
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ContractError(f"contract columns absent from the source: {missing}")
    return df.select(*[F.col(quote_name(c)) for c in columns])


def apply_rules(df: DataFrame, rules: Sequence, keep: Sequence[str] = ()) -> DataFrame:
    """One output column per rule: its SQL ``transform`` over alias ``src``, else the source
    column ``name``, named ``target``.  Columns without a rule do not reach silver; ``keep``
    names source columns carried along unchanged after the rule columns."""
    src = df.alias("src")
    return src.select(
        *[F.expr(source_sql(r.name, r.transform)).alias(r.target) for r in rules],
        *[F.col(f"src.{quote_name(c)}").alias(c) for c in keep],
    )
