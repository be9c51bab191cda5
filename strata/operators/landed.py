"""Landed JSON lines: which become bronze rows, which are quarantined, and why.

A landed line is ``(file_path, file_modified_at, line_no, line)``.  A line becomes a bronze row
only when it is one JSON object; every contract column is then kept as text — a JSON string
gives its content, a number or array its JSON text, an absent key or ``null`` gives NULL — and
other keys are dropped.  The same functions serve the batch jobs over a table of landed lines
and each micro-batch of the file stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.rules import quote_name

LINES_SCHEMA = "file_path string, file_modified_at timestamp, line_no int, line string"


def is_json_object(line: Column) -> Column:
    """True when the text is one JSON object and nothing after it."""
    alone = F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1
    return line.rlike(r"^[ \t\r\n]*\{") & F.coalesce(alone, F.lit(False))


def contract_struct(columns: Sequence[str]) -> str:
    """A struct type of the contract columns, all read as text."""
    return "struct<" + ",".join(f"{quote_name(c)}:string" for c in columns) + ">"


def parsed_fields(line: Column, columns: Sequence[str]) -> Column:
    """The contract columns of a JSON line as text fields."""
    return F.from_json(line, contract_struct(columns))


_STRING = r"""(?:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')"""


def member_pattern(depth: int = 64) -> str:
    """A pattern that finds the members of a valid JSON object one by one, each with its value as group 1.

    Strings and nested arrays and objects are passed over whole, down to ``depth`` levels.  Nothing is ever tried twice,
    so long lines take time in proportion to their length.
    """
    nested = rf"""[\[{{](?:[^\[\]{{}}"']++|{_STRING})*+[\]}}]"""
    for _ in range(depth - 1):
        nested = rf"""[\[{{](?:[^\[\]{{}}"']++|{_STRING}|{nested})*+[\]}}]"""
    return rf"""(?s)\G\s*+[{{,]\s*+{_STRING}\s*+:\s*+({_STRING}|{nested}|[^\s,\[\]{{}}"']++)"""


def member_text(value: Column) -> Column:
    """A JSON value as text: what a string says, NULL for ``null``, anything else exactly as it is written."""
    plain = F.substring(value, F.lit(2), F.length(value) - 2)
    said = F.when(value.contains("\\"), F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<string>")[0]).otherwise(plain)
    return F.when(value.rlike("^[\"']"), said).when(value != "null", value)


def bronze_rows(lines: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Contract columns (all text) of every line that is one JSON object, plus ``keep`` columns.

    Each line is split into its members once, whatever the number of columns.  Of a repeated key the last value counts.
    Only lines nested deeper than the pattern goes are parsed instead, which writes their numbers anew.
    """
    line = F.col("line")
    members = F.struct(
        F.reverse(F.json_object_keys(line)).alias("_names"),
        F.reverse(F.regexp_extract_all(line, F.lit(member_pattern()), F.lit(1))).alias("_values"),
    )
    # filters on the columns stay above a generator; pushed below, they would split the line again for each column
    members = lines.where(is_json_object(line)).select(*keep, line.alias("_line"), F.inline(F.array(members)))
    whole = F.size("_names") == F.size("_values")
    value = {c: F.get("_values", F.array_position("_names", c).cast("int") - 1) for c in columns}
    return members.select(
        *keep, *[F.when(whole, member_text(value[c])).otherwise(parsed_fields(F.col("_line"), [c])[c]).alias(c) for c in columns]
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot become bronze rows: ``empty`` (blank) or ``invalid``, with the raw text."""
    blank = F.coalesce(F.col("line"), F.lit("")).rlike(r"^\s*$")
    return lines.where(~F.coalesce(is_json_object(F.col("line")), F.lit(False))).select(
        "file_path",
        "line_no",
        "file_modified_at",
        F.when(blank, F.lit("empty")).otherwise(F.lit("invalid")).alias("reason"),
        F.col("line").alias("raw_line"),
    )


def top_level_keys(lines: DataFrame) -> DataFrame:
    """(file_path, file_modified_at, line_no, key_name) per top-level key of each JSON object line."""
    return lines.select(
        "file_path", "file_modified_at", "line_no", F.explode(F.json_object_keys("line")).alias("key_name")
    )


def file_copies(lines: DataFrame) -> DataFrame:
    """Files whose lines equal an earlier-arrived file's lines, line by line.

    Each file gets an order-independent fingerprint — the line count and the sum of 64-bit hashes
    of (line_no, line), both combinable aggregates, so no file's lines are gathered in one task.
    Within a fingerprint the earliest arrival is the original; every later file is then checked
    exactly against it by joining their lines (a star join to the original, never all pairs),
    so a hash collision cannot report a false copy.
    """
    line_hash = F.xxhash64(F.col("line_no"), F.col("line")).cast("decimal(38,0)")
    prints = lines.groupBy("file_path").agg(
        F.max("file_modified_at").alias("file_modified_at"), F.count(F.lit(1)).alias("lines"),
        F.sum(line_hash).alias("_fp"),
    )
    firsts = prints.groupBy("lines", "_fp").agg(
        F.min(F.struct("file_modified_at", "file_path")).alias("_orig"), F.count(F.lit(1)).alias("_n")
    ).where("_n > 1")
    candidates = prints.join(firsts, ["lines", "_fp"]).where(F.col("file_path") != F.col("_orig.file_path")).select(
        "file_path", "file_modified_at", "lines", F.col("_orig.file_path").alias("original_file_path"),
        F.col("_orig.file_modified_at").alias("original_modified_at"),
    )
    copy_lines = lines.join(candidates.select("file_path", "original_file_path"), "file_path").select(
        "original_file_path", "file_path", "line_no", "line"
    )
    orig_lines = lines.select(F.col("file_path").alias("original_file_path"), "line_no", F.col("line").alias("_ol"))
    matched = copy_lines.join(orig_lines, ["original_file_path", "line_no"]).where(
        F.col("line").eqNullSafe(F.col("_ol"))
    ).groupBy("file_path").agg(F.count(F.lit(1)).alias("_matched"))
    return candidates.join(matched, "file_path").where(F.col("_matched") == F.col("lines")).select(
        "file_path", "file_modified_at", "original_file_path", "original_modified_at", "lines",
        ((F.unix_micros("file_modified_at") - F.unix_micros("original_modified_at")) / 1_000_000.0).alias(
            "redelivered_after_seconds"
        ),
    )
