"""Small spec rows built inside the tests."""

from __future__ import annotations

import contextlib
import io
import json

SPEC_DDL = (
    "dataflow_id string, dataflow_group string, entity string, source_format string, "
    "source_details map<string,string>, target_details map<string,string>, select_columns array<string>, "
    "primary_keys string, column_transforms string, data_quality_expectations string, "
    "table_properties map<string,string>, cluster_by array<string>, is_active boolean, "
    "framework_min_version string, spec_version int"
)


def spec_row(
    dataflow_id="df-1", group="g", entity="e", source_format="lakeflow_connect", source_details=None,
    target_details=None, select_columns=None, keys=None, rules=None, quality=None, properties=None,
    cluster_by=None, active=True, min_version=None, version=1,
):
    def text(v):
        return v if v is None or isinstance(v, str) else json.dumps(v)

    return (
        dataflow_id, group, entity, source_format, source_details or {},
        target_details or {"bronze_table": f"{entity}_bronze", "silver_table": f"{entity}_silver"},
        select_columns, text(keys), text(rules), text(quality), properties, cluster_by, active, min_version, version,
    )


def specs_frame(spark, *rows):
    return spark.createDataFrame(list(rows), SPEC_DDL)


def rule(name, target, transform=None, compare=None, type_="string"):
    out = {"name": name, "target": target, "type": type_, "transform": transform}
    if compare is not None:
        out["compare"] = compare
    return out


def plan_text(df) -> str:
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()
