"""Each batch dataset equals its DuckDB reference SQL, as a multiset of rows."""

import os

import pytest

from roadcast.plans import datasets, reference_sql
from tests.compare import diff, duck_rows, duckdb_over, spark_rows
from tests.conftest import data_root, tables

# The folder of small tables with nulls, repeats and repeated keys sits beside the scale folders when present.
SCALES = ["sf0.01"] + (["odd"] if os.path.isdir(os.path.join(data_root(), "odd")) else [])


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(reference_sql.by_dataset()))
def test_dataset_matches_reference_sql(spark, name, scale):
    d = tables(scale) if scale != "odd" else os.path.join(data_root(), "odd")
    got = spark_rows(getattr(datasets, name)(spark, d))
    want = duck_rows(duckdb_over(d), reference_sql.by_dataset()[name])
    assert got == want, diff(got, want)
