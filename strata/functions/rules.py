"""Spec rule text turned into Spark columns.

Column rules and quality predicates are Spark SQL text by design (the spec table is trusted
code); they are compiled with ``F.expr`` so they run inside whole-stage codegen like any
built-in expression.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_VALUE_WORD = re.compile(r"\bvalue\b")
_QUOTED = re.compile(r"('(?:[^'\\]|\\.|'')*'|\"(?:[^\"\\]|\\.)*\"|`[^`]*`)")


def has_value_placeholder(template: str | None) -> bool:
    """A normalize template applies only when it names the lower-case word ``value``."""
    if not template:
        return False
    return any(_VALUE_WORD.search(part) for part in _QUOTED.split(template)[::2])


def fill_template(template: str, operand_sql: str) -> str:
    """Put ``(operand_sql)`` in place of every whole word ``value`` outside quoted text."""
    pieces = _QUOTED.split(template)
    for i in range(0, len(pieces), 2):
        pieces[i] = _VALUE_WORD.sub(lambda _m: f"({operand_sql})", pieces[i])
    return "".join(pieces)


def quote_name(name: str) -> str:
    """A column name quoted for Spark SQL text."""
    return "`" + name.replace("`", "``") + "`"


def source_sql(name: str, transform: str | None) -> str:
    """SQL of a column rule over the bronze row aliased ``src``."""
    return transform if transform and transform.strip() else f"src.{quote_name(name)}"


def sql_column(sql: str) -> Column:
    """A column from Spark SQL expression text."""
    return F.expr(sql)


def violated(predicate_sql: str) -> Column:
    """A row violates a rule unless the predicate is true; NULL is a violation."""
    return ~F.coalesce(F.expr(predicate_sql), F.lit(False))
