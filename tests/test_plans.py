"""Physical plans of the batch datasets: no nested loops, no Python rows, pruned scans."""

import contextlib
import io

import pytest

from roadcast.plans import datasets, reference_sql
from tests.conftest import tables

# Every dataset a user reads from the input tables, whether or not it has reference SQL.
DATASETS = sorted(set(reference_sql.by_dataset()) | {"incidents_enriched", "duration_quantiles_by_category",
                                                     "distinct_road_estimate", "preview_rows", "text_extract",
                                                     "risk_alerts"})


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", DATASETS)
def test_no_nested_loop_or_python(spark, name):
    plan = plan_of(getattr(datasets, name)(spark, tables("sf0.001")))
    for bad in ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "PythonMapInArrow", "MapInPandas"):
        assert bad not in plan, f"{name} plans {bad}"


def test_flagship_prunes_columns_and_partial_aggregates(spark):
    df = datasets.corridor_risk(spark, tables("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    formatted = buf.getvalue()
    assert "ReadSchema: struct<line:string>" in formatted
    assert "ReadSchema: struct<road_inc:string,start_time:string,end_time:string,description:string>" in formatted
    assert "partial_max" in formatted
    assert "NestedLoop" not in text


@pytest.mark.parametrize("name", ["late_readings", "latest_per_corridor", "hourly_risk_history", "corridor_risk", "reading_gaps"])
def test_each_scan_parses_its_lines_once(spark, name):
    plan = getattr(datasets, name)(spark, tables("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    scans = [line for line in plan.splitlines() if "Relation" in line and "line#" in line]
    assert plan.count("from_json(") == len(scans) > 0
